"""Scoring, sampling and checkpoint jobs checked against brute-force Python."""

import math

import numpy as np
import pytest

from wordloom.models import lstm
from wordloom.plans import saved_models, treebank_jobs
from wordloom.sources import checkpoints
from wordloom.training import kernels


def brute_force_log_probs(p, ids):
    """Plain-Python LSTM, one scalar at a time, for a single sentence."""
    emb, wih, whh = p["embedding.weight"], p["lstm.weight_ih_l0"], p["lstm.weight_hh_l0"]
    bih, bhh, wl, bl = p["lstm.bias_ih_l0"], p["lstm.bias_hh_l0"], p["linear.weight"], p["linear.bias"]
    hid = whh.shape[1]
    h = [0.0] * hid
    c = [0.0] * hid
    out = []
    sig = lambda v: 1.0 / (1.0 + math.exp(-v))
    for tok in ids:
        x = emb[tok]
        z = [sum(wih[r][k] * x[k] for k in range(len(x))) + bih[r] + bhh[r] + sum(whh[r][k] * h[k] for k in range(hid)) for r in range(4 * hid)]
        c = [sig(z[hid + j]) * c[j] + sig(z[j]) * math.tanh(z[2 * hid + j]) for j in range(hid)]
        h = [sig(z[3 * hid + j]) * math.tanh(c[j]) for j in range(hid)]
        s = [sum(wl[r][k] * h[k] for k in range(hid)) + bl[r] for r in range(len(bl))]
        m = max(s)
        lse = m + math.log(sum(math.exp(v - m) for v in s))
        out.append([v - lse for v in s])
    return out


def test_score_tokens_matches_brute_force(spark, small_dir):
    model = checkpoints.saved_model(spark, small_dir, 7002)
    words = {r["token"]: r["id"] for r in model.words.collect()}
    scored = saved_models.score_tokens(spark, small_dir).collect()
    sentences = treebank_jobs.treebank_sentences(spark, small_dir).where("split = 'test'").collect()
    by_key = {(r.file, r.first_line_no): r for r in sentences}
    checked = 0
    for key, s in list(by_key.items())[:3]:
        ids = [words.get(w.lower(), words["<unk>"]) for w in s.words]
        want = brute_force_log_probs(model.tensors, ids)
        got = sorted((r for r in scored if (r.file, r.first_line_no) == key), key=lambda r: r.pos)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert np.allclose(g.log_probs, w, atol=1e-9)
            assert abs(sum(math.exp(v) for v in g.log_probs) - 1) < 1e-9
            checked += 1
    assert checked > 0


def test_batching_does_not_change_scores():
    rng = np.random.default_rng(1)
    p = kernels.init_params(30, 5, 4, 7, seed=3)
    sentences = [rng.integers(0, 30, n) for n in (1, 9, 3, 0, 17, 5)]
    together = lstm.score_sentences(p, sentences, max_tokens=20)
    for s, lp in zip(sentences, together):
        alone = lstm.score_sentences(p, [s])[0]
        assert np.allclose(lp, alone)


def test_prediction_report_and_rollups_agree(spark, small_dir):
    report = saved_models.prediction_report(spark, small_dir).collect()
    confusion = saved_models.tag_confusion_counts(spark, small_dir).collect()
    assert sum(r.tokens for r in confusion) == len(report)
    assert sum(r.tokens for r in confusion if r.actual == r.predicted) == sum(r.correct for r in report)
    assert all(r.predicted != "<pad>" for r in report)
    per_tag = saved_models.per_tag_accuracy(spark, small_dir).collect()
    assert sum(r.correct for r in per_tag) == sum(r.correct for r in report)


def test_words_without_context_unknowns_share_a_tag(spark, small_dir):
    rows = saved_models.tag_words_without_context(spark, small_dir).collect()
    model = checkpoints.saved_model(spark, small_dir, 7002)
    known = {r["token"] for r in model.words.collect()}
    unknown_tags = {(r.tag, round(r.log_prob, 12)) for r in rows if r.word not in known or r.word == "<unk>"}
    assert len(unknown_tags) <= 1


def test_language_model_lane_losses_sum_to_perplexity(spark, small_dir):
    lanes = saved_models.lane_test_losses(spark, small_dir).collect()
    total = saved_models.language_model_test_perplexity(spark, small_dir).first()
    assert total.targets == sum(r.targets for r in lanes) == 30 * total.windows
    assert abs(total.loss - sum(r.loss_sum for r in lanes) / total.targets) < 1e-9
    assert abs(total.perplexity - math.exp(total.loss)) < 1e-6


def test_generation_is_reproducible_and_partition_free(spark, small_dir):
    model = checkpoints.saved_model(spark, small_dir, 7003)
    ids = spark.range(0, 40).withColumnRenamed("id", "sample_id")
    a = saved_models.generate_samples(spark, model, ids.repartition(1), 12, seed=5).collect()
    b = saved_models.generate_samples(spark, model, ids.repartition(7), 12, seed=5).collect()
    assert sorted(a) == sorted(b)
    c = saved_models.generate_samples(spark, model, ids, 12, seed=6).collect()
    assert sorted(a) != sorted(c)
    vocab = {r["id"] for r in model.words.collect()}
    assert all(r.token_id in vocab for r in a)


def test_first_draw_follows_model_probability():
    p = kernels.init_params(6, 3, 4, 6, seed=9)
    ids = np.arange(20000, dtype=np.int64)
    drawn = lstm.generate(p, ids, 1, seed=11)[:, 0]
    first = np.minimum((lstm.uniforms(11, ids, -1) * 6).astype(np.int64), 5)
    for start in range(6):
        sel = first == start
        lp, _ = kernels.predict(p, np.array([[start]]))
        want = np.exp(lp[0, 0])
        got = np.bincount(drawn[sel], minlength=6) / sel.sum()
        assert np.abs(got - want).max() < 0.05


def test_load_checkpoint_flags_bad_tensors(spark, data_root):
    rows = {r.ckpt_id: r for r in checkpoints.load_checkpoint(spark, f"{data_root}/sf0.1").collect()}
    assert rows[7002].valid and rows[7003].valid
    assert not rows[7004].valid and rows[7004].reason == "value count differs from shape"
    assert rows[7002].hidden == 16 and rows[7003].outputs == rows[7003].vocab_size


def test_invalid_checkpoint_refuses_to_score(spark, data_root):
    with pytest.raises(ValueError):
        checkpoints.saved_model(spark, f"{data_root}/sf0.1", 7004)


def test_tokenize_requests_sources(spark):
    from wordloom.plans.saved_models import requests_to_tokens

    # Made-up requests: text with a no-break space and a decomposed accent, a token list, nothing.
    rows = [
        (1, "Hello, wórld!", None),
        (2, "   ", ["a", "b"]),
        (3, None, []),
        (4, "x y", ["ignored"]),
    ]
    df = spark.createDataFrame(rows, "request_id long, text string, tokens array<string>")
    got = {r.request_id: (r.source, r.tokens) for r in requests_to_tokens(df).collect()}
    assert got[1] == ("text", ["Hello", ",", "wo", "́", "rld", "!"])
    assert got[2] == ("tokens", ["a", "b"])
    assert got[3] == ("rejected", None)
    assert got[4] == ("text", ["x", "y"])
