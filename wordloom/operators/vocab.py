"""Vocabularies: first-seen ids, frequency-ranked ids with specials, and tag ids.

Ids come from a distributed rank (range sort + per-partition offsets), so a
vocabulary of any size is built without a single-partition window, and the ids do
not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import range_sorted, with_global_rank


def _specials(spark: SparkSession, specials: Sequence[str], token_col: str) -> DataFrame:
    return spark.createDataFrame(
        [(t, i, 0) for i, t in enumerate(specials)], f"{token_col} string, id int, freq long"
    )


def frequency_vocab(
    tokens: DataFrame,
    token_col: str = "token",
    min_freq: int = 2,
    specials: Sequence[str] = ("<unk>", "<pad>"),
) -> DataFrame:
    """``(token, id, freq)``: specials first (freq 0), then tokens seen at least
    ``min_freq`` times by falling frequency, then ascending token (code point order).

    A token equal to a special keeps the special's row only.
    """
    counts = (
        tokens.groupBy(F.col(token_col).alias(token_col))
        .agg(F.count(F.lit(1)).alias("freq"))
        .where((F.col("freq") >= min_freq) & ~F.col(token_col).isin(list(specials)))
    )
    ranked = with_global_rank(range_sorted(counts, [F.col("freq").desc(), F.col(token_col).asc()]), "_r")
    body = ranked.select(token_col, (F.col("_r") + len(specials)).cast("int").alias("id"), "freq")
    return _specials(tokens.sparkSession, specials, token_col).unionByName(body)


def first_seen_vocab(occurrences: DataFrame, token_col: str = "token", order_col: str = "gpos") -> DataFrame:
    """``(token, id, freq)``: ids from 0 in order of first occurrence, no cut-off.

    ``occurrences`` has one row per token occurrence with a global order column.
    The grouping combines map-side, so a very frequent token costs one partial row
    per task.
    """
    firsts = occurrences.groupBy(token_col).agg(
        F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("freq")
    )
    ranked = with_global_rank(range_sorted(firsts, ["_first"]), "_r")
    return ranked.select(token_col, F.col("_r").cast("int").alias("id"), "freq")
