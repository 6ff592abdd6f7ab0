"""Mixing sources to target weights.

Every source gets a budget of words. Whole epochs over the source come first; the rest of the
budget is filled by weighted sampling without replacement: each document draws an exponential
key whose rate is its quality weight, and documents are taken in the order of their keys until
the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, separated by spaces and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word budgets of the sources in ``sizes`` (``source``, ``source_size``, ``n_docs``).

    Sources take the ``weights`` in turn, by code point and null last, and divide ``share`` of
    all words by them. No source gets more than ``most`` times its size; what it can't use goes
    to the others by weight. That is the same as raising one common level until the budget is
    spent: sources are sorted by the level at which they are full, and the level of those that
    never fill is what the full ones leave, divided by the remaining weight.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (by_name % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    full_at = Window.orderBy("full", F.col("source").asc_nulls_last())
    before, after = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") < F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    cut_last: bool = True,
) -> DataFrame:
    """``(doc_id, size, source, source_size, target, taken)`` for every row of ``docs``.

    Reads ``doc_id``, ``text`` and ``source``. ``taken`` is the number of words the mix takes
    from a document, repeats counted: its size times the source's whole epochs, plus what the
    sample takes. With ``cut_last`` the last sampled document gives only the words that are
    missing, so a source meets its target to the word; without it, that document is taken whole
    if this comes nearer to the target. The quality weight is 1 for texts whose words have 3 to
    10 characters on average and 0.5 for others. Keys depend on the id, the text and the seed
    alone, so reruns agree. Empty texts have no words to take; null ids and sources are kept,
    and repeated rows are documents of their own.

    The order of the keys within a source is found in slices of the key's range, about as many
    as each has documents, so a source that holds most of the corpus is spread over many tasks.
    """
    checkpoint_root(docs.sparkSession)
    identity = F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed))
    uniform = (F.shiftrightunsigned(identity, 11) + 0.5) / float(1 << 53)
    per_word = F.length("text") / F.greatest("size", F.lit(1))
    quality = F.when(per_word.between(4, 11), 1.0).otherwise(0.5)
    sized = (
        docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
        .select("doc_id", "source", "size", identity.alias("identity"), (-F.log(uniform) / quality).alias("key"))
        .checkpoint()
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "of_source").checkpoint()
    slices = F.ceil(F.sqrt("n_docs"))
    keyed = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size"))
    )
    earlier = Window.partitionBy("in_source").orderBy("in_slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_starts = (
        keyed.groupBy(F.col("source").alias("in_source"), F.col("slice").alias("in_slice"))
        .agg(F.sum("size").alias("words"))
        .select("in_source", "in_slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    in_order = Window.partitionBy("source", "slice").orderBy("key", "identity", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    here = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice"))
    left = F.col("rest") - F.col("start") - F.coalesce(F.col("before"), F.lit(0))
    sampled = F.greatest(F.lit(0), F.least("size", left)) if cut_last else F.when(left * 2 >= F.col("size"), F.col("size")).otherwise(0)
    return (
        keyed.withColumn("before", F.sum("size").over(in_order))
        .join(slice_starts, here)
        .select("doc_id", "size", "source", "source_size", "target", (F.col("epochs") * F.col("size") + sampled).cast("long").alias("taken"))
    )
