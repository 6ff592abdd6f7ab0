"""Tab-separated treebank files: one ``word<TAB>coarse<TAB>fine`` line per token, an
empty line between sentences.

Sentences are cut without a per-file window (one file may hold a large share of all
lines): lines are range-sorted on (file, line_no) across many partitions, the last
boundary line above each line is carried down with the distributed forward fill, and
the lines of a sentence are then grouped on (file, boundary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import forward_fill, range_sorted

_SEP = "\u0001"


def segment_lines(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Tag every non-empty line with the sentence it belongs to.

    Input ``(split, file, line_no, line)``. One trailing carriage return is removed.
    Returns the token lines with ``seg`` (line_no of the boundary above, -1 at the
    start of a file) and ``fields`` (the line split on tab, trailing empty fields kept).
    """
    cleaned = lines.select(
        "split", "file", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line")
    )
    marked = cleaned.withColumn(
        "_mark",
        F.when(F.col("line") == "", F.concat(F.col("file"), F.lit(_SEP), F.col("line_no").cast("string"))),
    )
    ordered = range_sorted(marked, ["file", "line_no"], num_partitions, dedupe_on=["file", "line_no"])
    filled = forward_fill(ordered, "_mark")
    mark_ln = F.substring_index(F.col("_mark"), _SEP, -1)
    mark_file = F.expr(f"left(_mark, length(_mark) - length(substring_index(_mark, '{_SEP}', -1)) - 1)")
    seg = F.when(F.col("_mark").isNotNull() & (mark_file == F.col("file")), mark_ln.cast("long")).otherwise(
        F.lit(-1).cast("long")
    )
    return filled.where(F.col("line") != "").select(
        "split", "file", "line_no", seg.alias("seg"), F.split(F.col("line"), "\t", -1).alias("fields")
    )


def parse_treebank(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sentences of treebank lines, well-formed or not.

    One row per sentence: ``split, file, first_line_no, words, udtags, ptbtags`` (aligned,
    in line order) and ``malformed`` (some line did not have exactly three fields).
    """
    tokens = segment_lines(lines, num_partitions)
    grouped = tokens.groupBy("split", "file", "seg").agg(
        F.min("line_no").alias("first_line_no"),
        F.array_sort(F.collect_list(F.struct("line_no", "fields"))).alias("ls"),
        F.max((F.size("fields") != 3).cast("int")).alias("_bad"),
    )
    return grouped.select(
        "split",
        "file",
        "first_line_no",
        F.transform("ls", lambda x: F.get(x["fields"], 0)).alias("words"),
        F.transform("ls", lambda x: F.get(x["fields"], 1)).alias("udtags"),
        F.transform("ls", lambda x: F.get(x["fields"], 2)).alias("ptbtags"),
        (F.col("_bad") == 1).alias("malformed"),
    )


def well_formed(sentences: DataFrame) -> DataFrame:
    """Sentences whose every line had three fields, without the flag."""
    return sentences.where(~F.col("malformed")).drop("malformed")
