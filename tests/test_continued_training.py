"""Saved models that are trained further or used after reloading; small models on invented text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.plans import treebank_jobs
from wordloom.sources.checkpoints import  tensors_to_rows

SMALL = {"embed": 4, "hidden": 8, "lanes": 4, "seq_length": 5, "shards": 2}


@pytest.fixture()
def corpus(spark, tmp_path):
    rows = [("train", "a", i, "the cat sat on the mat" if i % 3 else "a dog ran") for i in range(60)]
    spark.createDataFrame(rows, "split string, file string, line_no long, line string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    return str(tmp_path)


def rows_of(spark, tensors, model="bilstm_tagger", words=6, tags=3):
    meta = {"ckpt_id": 0, "run_id": "r", "model": model, "epoch": 1, "loss": 1.0}
    vocab = [(0, "word", w, i) for i, w in enumerate(["<unk>", "<pad>", *"abcd"][:words])] + [(0, "tag", t, i) for i, t in enumerate(["<pad>", "X", "Y"][:tags])]
    return tensors_to_rows(spark, tensors, meta, block_size=7), spark.createDataFrame(vocab, "ckpt_id long, kind string, token string, id int")


def test_shuffled_batches(spark):
    rows = [("f", i, i * i % 23 + 1) for i in range(205)]
    df = spark.createDataFrame(rows, "file string, first_line_no long, length int")
    found = [tuple(r) for r in treebank_jobs.shuffled_batches(df, 10, 4, 3, seed=5).collect()]
    again = treebank_jobs.shuffled_batches(df.repartition(7).orderBy("length"), 10, 4, 3, seed=5).collect()
    assert sorted(found) == sorted(map(tuple, again))
    orders = set()
    for epoch in (1, 2, 3):
        own = [r for r in found if r[0] == epoch]
        assert sorted(r[1:4] for r in own) == sorted(rows)
        batches = {}
        for r in own:
            batches.setdefault(r[5], []).append(r)
        assert sorted(batches) == list(range(21)) and sorted(len(b) for b in batches.values()) == [5] + [10] * 20
        assert all({r[4] for r in b} == {i // 4} for i, b in batches.items())
        for pool in range(6):
            spans = sorted((min(r[3] for r in b), max(r[3] for r in b)) for b in batches.values() if b[0][4] == pool)
            assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        orders.add(tuple(sorted(own[0][1:] for own in batches.values())))
    assert len(orders) == 3
