"""Global order without a single partition.

Several jobs need a row's position in a total order over the whole table (the text
order of a token export, the line order of a corpus) or a value carried down that
order (a sentence key filled into the rows below it). An unpartitioned window would
move the whole table into one task. Instead:

1. range-partition the rows on the order columns and sort each partition;
2. number rows inside each partition with ``monotonically_increasing_id`` and cut
   the lineage with a reliable ``checkpoint()`` so the numbering is fixed;
3. reduce every partition to a one-row summary (row count, last non-null value,
   weight sum) in one aggregation, and prefix-scan those summaries; they are as many
   as the partitions, so the scan and the broadcast of its result stay small;
4. finish each row with a broadcast join of its partition's offset and carry.

Only step 1 shuffles the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from ..session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1

ROW_ID = "_row_id"
PART_ID = "_part_id"


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def default_partitions(df: DataFrame) -> int:
    """Partition count for a range sort: the session's shuffle partition setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_sorted(
    df: DataFrame,
    order: Sequence[str | Column],
    num_partitions: int | None = None,
    dedupe_on: Sequence[str] | None = None,
) -> DataFrame:
    """Range-partition on ``order``, optionally drop duplicate keys, sort each partition
    and number its rows; the result is checkpointed so partition ids and row numbers
    stay fixed for every later use.

    ``dedupe_on`` must be a prefix-compatible subset of the order columns: range
    partitioning already co-locates equal keys, so the de-duplication needs no second
    exchange.
    """
    checkpoint_root(df.sparkSession)  # fail early when no shared folder is configured
    n = num_partitions or default_partitions(df)
    cols = _as_columns(order)
    parted = df.repartitionByRange(n, *cols)
    if dedupe_on:
        parted = parted.dropDuplicates(list(dedupe_on))
    numbered = parted.sortWithinPartitions(*cols).withColumn(ROW_ID, F.monotonically_increasing_id())
    return numbered.checkpoint(eager=True)


def _part_id(row_id: Column) -> Column:
    return F.shiftright(row_id, _ROW_BITS).cast("int")


def _row_in_part(row_id: Column) -> Column:
    return F.col(ROW_ID).bitwiseAND(F.lit(_ROW_MASK))


def partition_summary(
    numbered: DataFrame, fill_col: str | None = None, weight_col: str | None = None
) -> DataFrame:
    """One row per partition of ``range_sorted`` output, with what later partitions need.

    A single aggregation over the checkpointed rows gives, per partition, its row count,
    its last non-null ``fill_col`` value and its ``weight_col`` sum. The prefix scan runs
    over those rows (as many as partitions, not rows) and yields ``_offset`` (rows
    before the partition), ``_carry`` (last non-null value before it) and ``_woffset``
    (weight before it). The result is small by construction and is joined back by
    broadcast.
    """
    part = _part_id(F.col(ROW_ID)).alias(PART_ID)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if fill_col:
        aggs.append(F.max_by(F.when(F.col(fill_col).isNotNull(), F.col(fill_col)), F.when(F.col(fill_col).isNotNull(), F.col(ROW_ID))).alias("_last"))
    if weight_col:
        aggs.append(F.sum(weight_col).cast("long").alias("_w"))
    rows = sorted(numbered.groupBy(part).agg(*aggs).collect(), key=lambda r: r[PART_ID])
    out, offset, carry, woffset = [], 0, None, 0
    for r in rows:
        out.append((r[PART_ID], offset, carry, woffset))
        offset += r["_n"]
        if fill_col and r["_last"] is not None:
            carry = r["_last"]
        if weight_col:
            woffset += r["_w"] or 0
    carry_type = numbered.schema[fill_col].dataType.simpleString() if fill_col else "string"
    return numbered.sparkSession.createDataFrame(
        out, f"{PART_ID} int, _offset long, _carry {carry_type}, _woffset long"
    )


def with_global_rank(numbered: DataFrame, rank_col: str = "seq", summary: DataFrame | None = None) -> DataFrame:
    """Add a gap-free 0-based rank to the output of ``range_sorted``: the partition's
    offset (from ``partition_summary``) plus the row's number inside its partition."""
    summary = summary if summary is not None else partition_summary(numbered)
    with_part = numbered.withColumn(PART_ID, _part_id(F.col(ROW_ID)))
    return (
        with_part.join(F.broadcast(summary.select(PART_ID, "_offset")), PART_ID)
        .withColumn(rank_col, F.col("_offset") + _row_in_part(F.col(ROW_ID)))
        .drop("_offset")
    )


def forward_fill(
    numbered: DataFrame, col: str, out_col: str | None = None, rank_col: str | None = None
) -> DataFrame:
    """Replace nulls in ``col`` with the last non-null value above them in the order of
    ``range_sorted``; leading nulls stay null. With ``rank_col``, also add the global rank.

    Each partition is contiguous in the order, so the fill inside a partition is a
    plain running "last non-null" in stored order, done on Arrow batches with pandas;
    the value a partition starts with comes from ``partition_summary``. No shuffle of
    the data itself.
    """
    out_col = out_col or col
    summary = partition_summary(numbered, fill_col=col)
    with_part = numbered.withColumn(PART_ID, _part_id(F.col(ROW_ID)))
    joined = with_part.join(F.broadcast(summary.select(PART_ID, "_offset", "_carry")), PART_ID)
    if rank_col:
        joined = joined.withColumn(rank_col, F.col("_offset") + _row_in_part(F.col(ROW_ID)))
    joined = joined.drop("_offset")
    schema = joined.schema
    if out_col not in [f.name for f in schema.fields]:
        schema = StructType(list(schema.fields) + [StructField(out_col, schema[col].dataType, True)])

    def fill(batches):
        import pandas as pd

        last = None
        current_part = None
        for pdf in batches:
            if pdf.empty:
                if out_col != col:
                    pdf[out_col] = pdf[col]
                yield pdf
                continue
            # Rows arrive in stored (sorted) order, one partition per task.
            part = pdf[PART_ID].iat[0]
            if part != current_part:
                current_part = part
                carry = pdf["_carry"].iat[0]
                last = None if carry is None or (isinstance(carry, float) and pd.isna(carry)) else carry
            values = pdf[col].copy()
            if last is not None and pd.isna(values.iat[0]):
                values.iat[0] = last
            filled = values.ffill()
            tail = filled.iat[-1]
            last = None if pd.isna(tail) else tail
            pdf[out_col] = filled
            yield pdf

    return joined.mapInPandas(fill, schema).drop("_carry")


def fill_down(
    rows: DataFrame, columns: Sequence[str], file: str = "file", row_no: str = "row_no", across_files: bool = True, block_rows: int = 100_000
) -> DataFrame:
    """Replace nulls by the last non-null value above them, in each of ``columns`` on its own.

    Returns one row per ``(file, row_no)``, which must not be null and whose rows must be copies: both
    columns and ``columns``, filled, and ``filled``, the names of the columns that got a value. The order
    is file, then row number; without ``across_files``, each file starts anew. Leading nulls stay null.

    Each file is cut into blocks of ``block_rows`` row numbers, which are filled in parallel. Only the
    last values of blocks are carried on, first within files, then from file to file (one row per file).
    The result does not depend on the size of the blocks.
    """
    last, carried = [f"_last_{c}" for c in columns], [f"_carried_{c}" for c in columns]
    block = Window.partitionBy(file, "_block").orderBy(row_no)
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # No join below can add a null check of its own to a scan, so all of them read the same shuffle.
    number = F.coalesce(F.floor(F.col(row_no) / block_rows), F.lit(0))
    known = rows.where(F.col(file).isNotNull() & F.col(row_no).isNotNull())
    inside = known.select(file, row_no, *columns, number.alias("_block")).select(
        "*", F.lead(row_no).over(block).alias("_next"), *[F.last(c, True).over(so_far).alias(n) for c, n in zip(columns, last)]
    )

    def above(values: DataFrame, window, names: Sequence[str]) -> DataFrame:
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return values.select("*", *[F.last(v, True).over(before).alias(n) for v, n in zip(last, names)])

    ends = inside.where("_next is null").select(file, "_block", *last)
    blocks = above(ends, Window.partitionBy(file).orderBy("_block"), carried).drop(*last)
    if across_files:
        in_order = Window.partitionBy(file).orderBy("_block")
        whole = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        file_ends = ends.select(
            file, F.lead("_block").over(in_order).alias("_next"), *[F.last(n, True).over(whole).alias(n) for n in last]
        ).where("_next is null")
        earlier = [f"_earlier_{c}" for c in columns]
        files = above(file_ends, Window.orderBy(file), earlier).select(file, *earlier)
        blocks = blocks.join(files, file).select(file, "_block", *[F.coalesce(c, e).alias(c) for c, e in zip(carried, earlier)])
    once = inside.where(F.col("_next").isNull() | (F.col("_next") != F.col(row_no)))
    values = {c: F.coalesce(n, k) for c, n, k in zip(columns, last, carried)}
    got = F.array(*[F.when(F.col(c).isNull() & v.isNotNull(), F.lit(c)) for c, v in values.items()])
    return once.join(blocks, [file, "_block"]).select(file, row_no, *[v.alias(c) for c, v in values.items()], F.array_compact(got).alias("filled"))


def with_prefix_sum(numbered: DataFrame, weight_col: str, out_col: str) -> DataFrame:
    """Add the exclusive running sum of ``weight_col`` in the order of ``range_sorted``.

    A row's value is the weight of every row before it in the total order: its
    partition's weight offset (from ``partition_summary``) plus the running sum inside
    the partition, computed on Arrow batches in stored order.
    """
    summary = partition_summary(numbered, weight_col=weight_col)
    with_part = numbered.withColumn(PART_ID, _part_id(F.col(ROW_ID)))
    joined = with_part.join(F.broadcast(summary.select(PART_ID, "_woffset")), PART_ID)
    schema = StructType(list(joined.schema.fields) + [StructField(out_col, LongType(), False)])

    def running(batches):
        carry = None
        current_part = None
        for pdf in batches:
            if pdf.empty:
                pdf[out_col] = pdf[weight_col].astype("int64")
                yield pdf
                continue
            part = pdf[PART_ID].iat[0]
            if part != current_part:
                current_part = part
                carry = int(pdf["_woffset"].iat[0])
            w = pdf[weight_col].fillna(0).astype("int64")
            csum = w.cumsum()
            pdf[out_col] = carry + csum - w
            carry = carry + int(csum.iat[-1])
            yield pdf

    return joined.mapInPandas(running, schema).drop("_woffset")
