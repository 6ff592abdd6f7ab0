"""Corpus jobs against plain Python versions, on small texts made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_near_duplicates
from wordloom.llm import fingerprints, language_id, repeated_passages, toxicity
from wordloom.llm.components import connected_components
from wordloom.llm.hilbert import hilbert_keys
from wordloom.llm.line_dedup import within_one_edit, without_repeated_lines
from wordloom.llm.mixing import mix_sources
from wordloom.llm.near_duplicates import near_duplicates
from wordloom.llm.nearest_neighbours import fit_curves, nearest
from wordloom.llm.packing import fullest, pack_documents
from wordloom.llm.repeated_passages import without_repeats
from wordloom.llm.suffixes import common_prefixes, suffix_array
from wordloom.llm.tokens import Encoder, token_count

SCHEMA = "doc_id long, text string, source string, score double, component string"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, a long text, and texts without words."""
    rng = random.Random(3)
    own = [sentence(rng, 80) for _ in range(30)]
    shared = sentence(rng, 40)
    own += [own[0], own[0], own[1] + " more", own[2].replace(" ", "\n", 5), f"{own[3]} {shared}", f"{shared} {own[4]}"]
    return own + ["", None, " \n\t", "one two", "one two", "x" * 5000, "ab" * 400, " ".join(own), "a  b\n\n c <|endoftext|> d "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["b", "a", None][i % 3], 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


MIXED = [
    "it's we'll 'sx x's 12ab,cd.e\nF g\n h\n\ni.\n j", "x<|endoftext|>y <|endoftext|>, a|b", "«é» “a” b’s\u3000c \u2009d\x85 e f", " a", "a ", "\n", "",
    "tail\n", "\nhead", "a.b;c!?d--e_f 3.14 1,200", "日本 語。x y", "a\x1c b\x00c", " ", "é", "ab\u2028c d\u00a0", "don't.\nStop",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_texts_of_many_signs_have_the_library_s_ids(tokenizer, name):
    path = os.path.join(os.path.dirname(tokenizer), name)
    with open(path, "rb") as f:
        encoder = Encoder(name.rpartition(".")[2], f.read())
    if name.endswith("json"):
        want = library_ids(path, MIXED)
    else:
        import sentencepiece

        want = sentencepiece.SentencePieceProcessor(model_file=path).encode(MIXED)
    for texts in (MIXED, MIXED[::-1], ["".join(MIXED)], [""], []):
        found = [ids.tolist() for ids in encoder(texts)]
        if len(texts) == len(MIXED):
            assert found == (want if texts[0] == MIXED[0] else want[::-1])
        assert encoder.counts(texts).tolist() == [len(ids) for ids in found]


def library_ids(path, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_are_the_library_s(spark, docs, texts, tokenizer, name):
    path = os.path.join(os.path.dirname(tokenizer), name)
    got = dict(docs.select("doc_id", token_count(spark, F.col("text"), path)).collect())
    assert got == {i: len(ids) for i, ids in enumerate(library_ids(path, texts))}


def test_remembered_words_keep_their_ids(tokenizer):
    odd = ["", " ", "  a  b ", "x\n\ny  z", " a", "a ", "a\n b", "<|endoftext|> a b<|endoftext|>", "it's  we'll 'tis", "\u3000 a   b", "é  ü"]
    with open(tokenizer, "rb") as f:
        encoder = Encoder("json", f.read())
    assert encoder([]) == []
    for texts in (odd, odd[::-1]):
        assert [ids.tolist() for ids in encoder(texts)] == library_ids(tokenizer, texts)


def test_packing_keeps_every_token_and_leaves_no_gap(docs, texts, tokenizer):
    rows = pack_documents(docs, tokenizer, length=64).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start * 4 == len(whole.get(r.doc_id, b"")) and len(r.ids) == 4 * r.length
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
    assert [np.frombuffer(whole[i], "<u4").tolist() for i in range(len(texts))] == [x + [2] for x in library_ids(tokenizer, texts)]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(ends.values()) / 64 + 3


def test_fullest_combination():
    assert sorted(fullest({5: [0, 0], 7: [0], 3: [0]}, 13)) == [3, 5, 5]
    assert fullest({9: [0]}, 8) == []


def test_mix_meets_targets(docs, texts):
    rows = mix_sources(docs).collect()
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert {r.doc_id: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert again == {r.doc_id: r.taken for r in rows}
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_a_row_loaded_twice_is_kept_once(spark):
    rng = random.Random(5)
    one, two, three = (sentence(rng, 50) for _ in range(3))
    rows = [(1, one), (1, one), (2, two), (3, one), (4, None), (4, None), (None, three), (None, three)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in remove_near_duplicates(spark, df, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (2, two), (4, None), (None, three), (None, three)], key=str)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def without_seen_windows(texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            window = data[s : s + 100]
            if window in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        want[i] = (bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return want


def test_repeated_passages_match_a_set_of_windows(docs, texts):
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(docs).collect()}
    assert got == without_seen_windows(texts)


def test_a_passage_after_different_texts_fills_no_shard(spark, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_MANY", 20)
    rng = random.Random(4)
    shared = sentence(rng, 60)
    own = texts + [f"{sentence(rng, 30)} {shared[i % 3 * 20 :]} {sentence(rng, 30)}" for i in range(300)]
    df = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string").repartition(5)
    marked = repeated_passages._marked_units(df, 100).cache()
    fragments = repeated_passages._fragments(df, marked, 100)
    assert marked.where("kind = 'm'").count() > 300
    assert fragments.where("bytes is not null").groupBy("anchor").count().agg(F.max("count")).first()[0] <= 20
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(df).collect()}
    assert got == without_seen_windows(own)


def test_suffix_array_and_common_prefixes():
    data = np.random.default_rng(0).integers(1, 4, 600).astype(np.uint8)
    data[300:400] = data[100:200]
    raw, order = bytes(data), suffix_array(data, 600)
    assert order.tolist() == sorted(range(600), key=lambda i: raw[i:])
    shared = common_prefixes(data, order)
    for a, b in zip(order, order[1:]):
        assert os.path.commonprefix([raw[a:], raw[b:]]) == raw[b : b + shared[b]]


def test_one_edit(spark):
    pairs = [("abc", "abc", True), ("abc", "abd", True), ("abc", "ab", True), ("", "a", True), ("", "", True)]
    pairs += [("abc", "bcd", False), ("abc", "acb", False), ("a", "abc", False), ("éa", "ée", True), ("ab", "ba", False)]
    df = spark.createDataFrame(pairs, "a string, b string, want boolean")
    assert df.where(within_one_edit(F.col("a"), F.col("b")) != F.col("want")).collect() == []


def test_repeated_lines_go_and_others_stay(spark):
    line, near = "a line that comes up in many documents", "a line that comes up in many documentz"
    rows = [(1, f"{line}\nown text of the first document"), (2, f"short\n{near}\nown text of another one"), (3, f"{line}\n{line}\nshort")]
    rows += [(4, None), (5, ""), (None, line)]
    got = dict(without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert got == {1: rows[0][1], 2: "short\nown text of another one", 3: "", 4: None, 5: "", None: line}


def test_numbered_lines_each_keep_a_near_one(spark):
    lines = [f"The order with the number {i:03} is on its way" for i in range(400)]
    rows = [(i, line, 5, [i]) for i, line in enumerate(lines)]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int, _drop array<int>")).collect()
    assert sorted((r.doc_id, r._drop, r.n_lines) for r in found) == [(i, [i], 1) for i in range(400)]
    digits = np.array([[int(c) for c in f"{i:03}"] for i in range(400)])
    near = (digits[:, None] != digits).sum(axis=2) <= 1
    stays = np.array([r.text != "" for r in sorted(found)])
    assert near[stays][:, stays].sum() == stays.sum()
    assert near[~stays][:, stays].any(axis=1).all()


def test_a_long_chain_of_similar_lines(spark):
    lines = ["".join("b" if j < i else "a" for j in range(60)) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = sorted(r.doc_id for r in without_repeated_lines(df).where("text <> ''").collect())
    assert kept[0] == 0 and kept[-1] >= 58 and {b - a for a, b in zip(kept, kept[1:])} <= {2, 3}


def test_fingerprints(spark, docs):
    own = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f"))
    rows = {r.doc_id: r.f for r in own.collect()}
    assert rows[0] == rows[30] == rows[31] and rows[36] == rows[37] == [] and len(rows[39]) == 1
    # Documents this short are sampled whole, so the estimates are exact.
    pair = own.where("doc_id = 1").select(F.col("f").alias("a")).crossJoin(own.where("doc_id = 32").select(F.col("f").alias("b")))
    a, b = F.col("a"), F.col("b")
    got = pair.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(b)).first()
    assert got == (76 / 77, 1.0, 77.0)


def test_next_row_wraps_around(docs, texts):
    got = {r.doc_id: r.next.doc_id for r in fingerprints.with_next(docs.select("doc_id"), ["doc_id"]).collect()}
    assert got == {i: (i + 1) % len(texts) for i in range(len(texts))}


def test_language_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"xx": "abcdo", "yy": "mnopé"}
    rows = []
    for i in range(400):
        lang, toxic = rng.choice(["xx", "yy"]), int(rng.random() < 0.3)
        words = ["".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(40)]
        rows.append((" ".join(words + ["zzbad"] * toxic), lang, toxic, i % 4 == 0))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, toxic int, held boolean")
    learnt = df.where("not held")
    languages = language_id.train_language_filters(learnt)
    toxic = toxicity.train_toxicity(df.select("doc_id", "text"), learnt.select("doc_id", "toxic"))
    texts = [r[0] for r in rows if r[3]]
    assert languages.predict(texts)[0] == [r[1] for r in rows if r[3]]
    assert ((toxic.score(texts) >= 0.5).astype(int) == [r[2] for r in rows if r[3]]).mean() > 0.97
    assert languages.predict([None, "", "12 !"])[0] == ["und"] * 3
    nothing = language_id.train_language_filters(df.where("false"))
    assert nothing.predict(["text"])[0] == ["und"] and toxicity.train_toxicity(df, df.where("false")).score([None])[0] == 0.5


def test_hilbert_neighbours_touch():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 16))
    vectors[7] = vectors[400]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {(q, int(i)) for q in range(0, 600, 50) for i in np.argsort(-np.where(np.arange(600) == q, -2, unit @ unit[q]), kind="stable")[:5]}
    assert len(found) == 60 and len(want & {(r.query_id, r.vec_id) for r in found}) >= 54
    few = nearest(spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"]) for r in few] == [(0, 1), (0, 2)]


def test_nearest_neighbours_among_copies_and_in_a_tight_cluster(spark):
    rng = np.random.default_rng(2)
    tight = np.eye(8)[0] + rng.normal(size=(9000, 8)) * 1e-6
    vectors = np.concatenate([rng.normal(size=(1000, 8)), tight, np.repeat(rng.normal(size=(1, 8)), 5000, axis=0)])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(df, F.col("vec_id") % 500 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 15000, 500))
    assert found[10000] == [10001, 10002, 10003, 10004, 10005]
    assert all(found[q] == [10000, 10001, 10002, 10003, 10004] for q in range(10500, 15000, 500))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(1000, 10000, 500):
        apart = ((unit - unit[q]) ** 2).sum(axis=1)
        assert apart[found[q]].max() < 1e-10


def test_blocks_with_very_many_vectors_are_dealt_in_parts():
    rng = np.random.default_rng(3)
    sample = np.concatenate([rng.normal(size=(2000, 8)), np.eye(8)[0] + rng.normal(size=(1000, 8)) * 1e-6])
    index = fit_curves(sample, 300_000, 5, 0.97)
    for curve, own in enumerate(index.blocks(sample).T):
        size = np.bincount(own, minlength=index.parts.shape[1]) * 100
        assert size.max() >= 100_000 and (size / index.parts[curve]).max() <= 4000
        reached = {int(b) for _, to in index.around(curve, own[:1]) for b in to}
        assert int(own[0]) in reached


def test_empty_tables(spark, docs, tokenizer):
    none = docs.where("false")
    for job in (near_duplicates, without_repeats, without_repeated_lines, mix_sources):
        assert job(none).count() == 0
    assert pack_documents(none, tokenizer).count() == 0
