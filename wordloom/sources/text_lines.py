"""Text files as numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def read_text_lines(spark: SparkSession, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Every line of the UTF-8 text files under ``path``: ``folders``, ``path``, ``line_no`` and ``line``.

    A line ends at a line feed, a carriage return, or both together, which are no part of it; nothing
    behind a file's last ending is a line. ``line_no`` counts from 0 without gaps in file order.
    ``folders`` names the ``key=value`` folders that become string columns. A byte order mark at a
    file's start is left out.

    Large files are read in blocks by many tasks. Each block numbers its own lines, and the lines of
    the blocks before it are added, so the result does not depend on how files are cut. Only the
    block sizes are shuffled.
    """
    schema = ", ".join(f"`{name}` string" for name in ("value", *folders))
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
    raw = spark.read.schema(schema).text(path, recursiveFileLookup=not folders).select(*folders, place.alias("at"), "value")
    raw = raw.select(*folders, "at.path", "at.block", F.col("value").alias("line"))

    def number(batches):
        """A block's lines arrive one after the other, in order."""
        last, count = None, 0
        for batch in batches:
            n = batch.num_rows
            paths = batch.column("path").dictionary_encode()
            keys = np.stack([paths.indices.to_numpy(), batch.column("block").to_numpy()])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if n else np.empty(0, np.int64)
            at = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
            if n:
                first = paths[0].as_py(), keys[1, 0]
                carried = count if first == last else 0
                at[: starts[1] if len(starts) > 1 else n] += carried
                last, count = (paths[n - 1].as_py(), keys[1, -1]), int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int64())], names=[*batch.schema.names, "at"])

    names = ", ".join(f"`{name}` string" for name in folders)
    numbered = raw.mapInArrow(number, f"{names + ', ' if names else ''}path string, block long, line string, at long")
    sizes = raw.groupBy("path", "block").count()
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return numbered.join(starts, ["path", "block"]).select(*folders, "path", (F.col("first") + F.col("at")).alias("line_no"), "line")
