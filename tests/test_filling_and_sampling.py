import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.models import lstm
from wordloom.operators.ordering import fill_down
from wordloom.operators.sampling import draw_index
from wordloom.plans import saved_models
from wordloom.sources.checkpoints import saved_model


def filled_by_hand(rows, columns, across_files=True):
    want, last, current = {}, {}, None
    for key, values in sorted({(r[0], r[1]): r[2:] for r in rows}.items()):
        if not across_files and key[0] != current:
            last = {}
        current, names, out = key[0], [], []
        for name, value in zip(columns, values):
            if value is None and last.get(name) is not None:
                names.append(name)
            last[name] = last.get(name) if value is None else value
            out.append(last[name])
        want[key] = (*out, names)
    return want


@pytest.mark.parametrize("across_files", [True, False])
def test_fill_down_does_not_depend_on_blocks(spark, across_files):
    rng = random.Random(3)
    pick = lambda: rng.choice([None, None, None, None, "", "NA", "é"])
    rows = [(f, i, pick() if f != "b" else None, pick()) for f in "abcd" for i in range(1, 40)]
    rows += rows[5:50]
    df = spark.createDataFrame(rows, "file string, row_no long, x string, y string")
    want = filled_by_hand(rows, ["x", "y"], across_files)
    for size in (1, 7, 1000):
        got = fill_down(df, ["x", "y"], across_files=across_files, block_rows=size).collect()
        assert len(got) == len(want)
        assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want
    assert fill_down(df.limit(0), ["x"]).count() == 0


def test_drawn_indexes_follow_their_probabilities(spark):
    p = [0.5, 0.0, 0.3, 0.2]
    scores = F.array(*[F.lit(math.log(x) if x else float("-inf")) for x in p])
    drawn = lambda parts: spark.range(0, 20_000, 1, parts).select("id", draw_index(scores, [F.col("id")], 5).alias("i"))
    counts = {r["i"]: r["count"] for r in drawn(3).groupBy("i").count().collect()}
    for i, x in enumerate(p):
        assert abs(counts.get(i, 0) - 20_000 * x) <= 5 * math.sqrt(20_000 * x)
    assert sorted(drawn(3).collect()) == sorted(drawn(8).collect())


def test_sample_taggings(spark, small_dir):
    drawn = saved_models.sample_taggings(spark, small_dir).toPandas()
    scores = saved_models.score_tokens(spark, small_dir).toPandas()
    assert len(drawn) == 10 * len(scores)
    names = {r["tag"]: r["id"] for r in saved_model(spark, small_dir, saved_models.TAGGER_CKPT).tags.collect()}
    p = np.exp(np.stack(scores["log_probs"]))
    p[:, names["<pad>"]] = 0
    p /= p.sum(axis=1, keepdims=True)
    at = {key: i for i, key in enumerate(zip(scores["file"], scores["first_line_no"], scores["pos"]))}
    rows = [at[key] for key in zip(drawn["file"], drawn["first_line_no"], drawn["pos"])]
    tags = drawn["tag"].map(names).to_numpy()
    assert np.allclose(drawn["prob"], p[rows, tags], rtol=1e-6)
    expected = 10 * p.sum(axis=0)
    assert (np.abs(np.bincount(tags, minlength=len(expected)) - expected) <= 5 + 5 * np.sqrt(expected)).all()


def test_completed_requests_have_the_models_probability(spark, small_dir):
    model = saved_model(spark, small_dir, saved_models.LANGUAGE_MODEL_CKPT)
    ids = {r["token"]: r["id"] for r in model.words.collect()}
    known = [w for w in ids if w != "<unk>"][:3]
    rows = [(1, "tokens", known), (2, "tokens", known), (3, "tokens", [None, "no such word"]), (4, "rejected", None)]
    requests = spark.createDataFrame(rows, "request_id long, source string, tokens array<string>")
    got = {r["request_id"]: r for r in saved_models.complete_requests(spark, requests, model, 6, 1).collect()}
    assert sorted(got) == [1, 2, 3] and got[1]["words"] != got[2]["words"]
    for request_id, _, tokens in rows[:3]:
        row = got[request_id]
        whole = [ids.get(t, ids.get("<unk>", 0)) for t in tokens] + [ids[w] for w in row["words"]]
        hs, _, _ = lstm.hidden_states(model.tensors, np.array([whole]))
        lp = lstm.output_log_probs(model.tensors, hs)[0]
        n = len(tokens)
        assert row["n_read"] == n
        assert row["log_prob"] == pytest.approx(sum(lp[i - 1, whole[i]] for i in range(n, n + 6)))
    alone = saved_models.complete_requests(spark, requests.where("request_id = 2"), model, 6, 1).first()
    assert alone["words"] == got[2]["words"]


def test_exported_vectors_are_the_saved_ones(spark, small_dir, out_dir):
    got = saved_models.export_word_vectors(spark, small_dir, out_dir=out_dir).collect()
    model = saved_model(spark, small_dir, saved_models.TAGGER_CKPT)
    ids = {r["token"]: r["id"] for r in model.words.collect()}
    written = sorted((i, w) for w, i in ids.items() if not set(w) & set(" \r\n"))
    assert [(r["line_no"], r["token"]) for r in sorted(got, key=lambda r: r["line_no"])] == [(n, w) for n, (_, w) in enumerate(written)]
    weights = model.tensors["embedding.weight"]
    assert all(r["vector"] == weights[ids[r["token"]]].tolist() for r in got)
    assert spark.read.parquet(f"{out_dir}/left_out").count() == len(ids) - len(written)


def test_drawing_by_groups_equals_drawing_from_all():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 3, (5000, 30))
    scores[:, 27:] = -np.inf
    u = rng.random(5000)
    want = lstm.log_softmax(scores[:, :27])
    drawn, log_prob = lstm.draw_scored(scores.copy(), u, 6)
    assert (drawn == lstm.draw(want, u)).all()
    assert np.allclose(log_prob, want[np.arange(5000), drawn], atol=1e-12)
    ends = lstm.draw_scored(scores.copy(), np.where(u < 0.5, 1e-17, 1 - 1e-16), 6)[0]
    assert ends.max() < 27


def test_few_requests_are_continued_in_many_tasks(spark, small_dir):
    # All in one partition: drawing the words must still be shared out.
    requests = spark.createDataFrame([(i, "tokens", ["a"]) for i in range(200)], "request_id long, source string, tokens array<string>").coalesce(1)
    done = saved_models.complete_requests(spark, requests, saved_models.saved_model(spark, small_dir, 7003), 3, 0)
    assert done.select(F.spark_partition_id()).distinct().count() > 4
