"""Leaving out rows that can't join before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 18


def may_match(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` may be among the values of the same column in ``keys``.

    The keys become a bitmap of 2^24 bits, so what is broadcast has at most 2^18 rows of two
    numbers whatever the number of keys. No match is lost; the more keys there are, the more
    other rows pass, and the join that follows has to sort them out.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(_WORDS * 64))
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")
