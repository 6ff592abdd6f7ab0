"""Collocations against a plain count of all phrases, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wordloom.llm.phrases import collocations
from wordloom.llm.quotient_filter import blocks, merged, permute, read_block, restore

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_count(docs, min_count, top, covered=100):
    times = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n\x0b\f\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            for m in range(1, 6):
                times["und" if lang is None else lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    for lang, f in sorted(times.items()):
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        inside = {p[i : i + m] for p in often for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * f[p] >= covered * f[p[i : i + m]]}
        rows = []
        for p in often.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        yield from [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    phrases = ["New York", "état de  l'art", "a b a b a b", "one two three four five six", "x", "Y.", "y,z", "  \xa0", "É é"]
    texts = [" ".join(rng.choice(phrases) for _ in range(rng.randint(1, 60))) for _ in range(120)]
    langs = ["en", "fr", None, "und", ""]
    return [(t, langs[i % 5]) for i, t in enumerate([*texts, *texts[:10], None, "", " \n.", "only", "w" * 70_000 + " x"])]


@pytest.mark.parametrize("covered", [60, 100])
def test_same_as_a_plain_count(spark, docs, covered):
    rows = spark.createDataFrame([(t, lang, 1, "x") for t, lang in docs], "text string, lang string, n int, word string").repartition(4)
    found = collocations(rows, min_count=8, top=40, covered=covered).collect()
    assert sorted(map(tuple, found)) == list(plain_count(docs, 8, 40, covered))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_filters_give_back_what_they_counted():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << 63, (50, 3)).astype(np.uint64)[rng.integers(0, 50, 4000)]
    assert (restore(permute(ids)) == ids).all()
    halves = [merged(permute(part), np.ones(len(part), np.int64)) for part in (ids[:1000], ids[1000:])]
    stored = [read_block(*block, 2) for half in halves for block in blocks(*half, 2)]
    keys, counts = merged(*(np.concatenate(x) for x in zip(*stored)))
    assert dict(zip(map(tuple, restore(keys).tolist()), counts.tolist())) == Counter(map(tuple, ids.tolist()))


def test_keys_that_share_their_first_number_stay_apart():
    keys = np.array([[1, 2], [1, 1], [1, 2], [0, 9]], np.uint64)
    found, counts = merged(keys, np.ones(4, np.int64))
    assert found.tolist() == [[0, 9], [1, 1], [1, 2]] and counts.tolist() == [1, 1, 2]
