"""Random choices from stored scores, fixed by a seed and a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_index(log_probs: Column, key: Sequence[Column], seed: int) -> Column:
    """An index of ``log_probs``, drawn with probability proportional to the exponential of its value.

    Gumbel noise is added to every value and the largest sum wins. The noise comes from a hash of seed,
    key and index, so a draw depends on nothing else: not on other rows or on how they are divided. Rows
    with different keys are independent. An entry of minus infinity is never drawn.
    """

    def noisy(log_prob, i):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key, i), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((log_prob - F.log(-F.log(uniform))).alias("score"), i.alias("i"))

    return F.array_max(F.transform(log_probs, noisy))["i"]
