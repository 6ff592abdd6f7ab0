"""Scoring holds a bounded number of tokens at a time, however many sentences a batch has."""

import numpy as np
import pyarrow as pa

from wordloom.models import lstm
from wordloom.plans import saved_models
from wordloom.training import kernels


def test_a_batch_is_scored_in_slices():
    lengths = [0, 5000, 12000, 3, 40000, 1, 0, *[20] * 3000, 0]
    tokens = pa.array([None if i == 6 else ["a"] * n for i, n in enumerate(lengths)], pa.list_(pa.string()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(lengths))), tokens], ["k", "toks"])
    slices = list(saved_models._token_slices(batch, "toks"))
    assert [k for part, _ in slices for k in part.column("k").to_pylist()] == list(range(len(lengths)))
    assert np.concatenate([own for _, own in slices]).tolist() == lengths
    assert all(own[:-1].sum() <= saved_models.SLICE_TOKENS for _, own in slices)


def test_sentences_are_padded_in_small_groups():
    p = kernels.init_params(5, 3, 4, 6, 0)
    sizes = []

    def log_probs(p, ids, lengths):
        sizes.append(ids.size)
        return np.zeros((*ids.shape, 6))

    lstm.score_sentences(p, [np.zeros(20, dtype=np.int64)] * 3000, log_probs=log_probs)
    assert max(sizes) <= 4096 and sum(sizes) == 60_000
