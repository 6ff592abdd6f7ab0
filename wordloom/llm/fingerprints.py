"""Document fingerprints: the smallest hashes of a document's word shingles.

The ``size`` smallest distinct hashes are a random sample of the shingles that is the same
wherever a shingle occurs. So the fingerprints of two parts can be merged into that of the
whole, and two fingerprints tell how much their documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE_WORDS = 5
SIZE = 128


def fingerprint(text: Column, words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """Ascending array of the ``size`` smallest shingle hashes of a text.

    Words are separated by white space. A text with fewer than ``words`` words is one shingle;
    a text without words, or null, has an empty fingerprint.
    """
    own = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(own, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - words, F.lit(0))
        every = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(h, i, words)))
        return F.when(F.size(h) > 0, every).otherwise(F.array().cast("array<bigint>"))

    return smallest(_once(hashes, shingles), size)


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together; shingles across their border are not in it."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two documents.

    Of the smallest hashes of both together, those in both fingerprints are counted. Two
    empty fingerprints are alike, an empty and another one have nothing in common.
    """
    both = F.array_intersect(merged(a, b, size), F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(both) / F.size(merged(a, b, size)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``size``, else from the largest hash kept."""
    span = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / span)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 0 for an empty ``a``."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 0.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], order: str = "doc_id") -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row that follows by ``order``; the last row gets the first.

    Rows are dealt into ranges of ``order``, and the first row of a range is also sent to the
    range before it, so every range finds its followers alone and each row moves once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / parts for i in range(1, parts)]
    bounds = docs.agg(F.percentile_approx(order, F.array(*[F.lit(s) for s in steps]), 10_000)).first()[0] if steps else None
    bounds = sorted(set(bounds or []))
    range_of = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b < F.col(order)))
    placed = docs.withColumn("_range", F.when(F.col(order).isNull(), 0).otherwise(range_of))
    firsts = placed.groupBy("_range").agg(F.min(order).alias("_first"), F.max(F.col(order).isNull()).alias("_nulls"))
    ranges = [(r["_range"], None if r["_nulls"] else r["_first"]) for r in firsts.orderBy("_range").collect()]
    if not ranges:
        return docs.withColumn("next", F.struct(*columns))
    before = {own: ranges[i - 1][0] for i, (own, _) in enumerate(ranges)}
    first = F.create_map(*[F.lit(x) for pair in ranges for x in pair]).cast("map<int,bigint>")
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    is_first = F.col(order).eqNullSafe(first[F.col("_range")])
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(previous[F.col("_range")].alias("range"), F.lit(True).alias("guest"))
    window = Window.partitionBy("_at.range").orderBy("_at.guest", F.col(order).asc_nulls_first())
    return (
        placed.withColumn("_at", F.explode(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
        .withColumn("next", F.lead(F.struct(*columns)).over(window))
        .where(~F.col("_at.guest"))
        .drop("_at", "_range")
    )
