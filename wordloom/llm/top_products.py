"""The exact k largest inner products of many query vectors among all vectors.

Queries and data share one cover tree over a sample, whose nodes cut the table into cells. A query's
k-th best score in the sample is a score that its answer reaches at least. The queries of a cell go
only to cells whose covering radius allows the worst such score among them. There both sides are
indexed again and searched together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root, ensure_workers_can_import
from .char_grams import mix
from .cover_tree import Best, cells, cover_tree, may_reach, products, search

_SAMPLE_NUMBERS = 1 << 21
_MOST_CELLS = 2048
_LONGEST = 2.0**31


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block_rows: int = 16_384) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each query row, best first.

    Reads ``vec_id`` and ``embedding``. Components become ``floor(scale * x)``, so a score is a whole
    number. Candidates are all rows but the query's own; ties go to the smaller id, and a query has
    fewer rows if there are fewer candidates. Vectors that are null, of another length than most, or
    hold nulls or numbers that are not finite take no part, nor do rows without an id and vectors so
    long (2^31 once scaled) that scores could pass 64 bits. Of rows that share an id, the one with the
    smallest vector counts.

    No score is lost whatever the sample: it only decides how much is left out. Cells of more than
    ``block_rows`` vectors are searched in parts.
    """
    spark = vectors.sparkSession
    ensure_workers_can_import(spark)
    checkpoint_root(spark)
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("vec_id is not null and v is not null")
        .where(finite)
    )
    lengths = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None or not lengths["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = (
        usable.where(F.size("v") == lengths["n"])
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
        .where(length * scale + np.sqrt(lengths["n"]) < _LONGEST)
        .select("vec_id", whole.alias("v"), "asks")
        .checkpoint()
    )
    n_rows = rows.count()
    share = min(1.0, _SAMPLE_NUMBERS / lengths["n"] / max(1, n_rows))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).select("vec_id", "v").toPandas()
    seen_ids = sample["vec_id"].to_numpy(np.int64)
    seen = np.stack(sample["v"]) if len(sample) else np.zeros((0, lengths["n"]))
    centres = cells(seen, min(_MOST_CELLS, -(-n_rows // block_rows))) if len(seen) else np.zeros((1, lengths["n"]))
    shared = spark.sparkContext.broadcast((centres, seen_ids, seen))

    def place(batches):
        """The nearest centre of each vector and how far it is; for queries, a score they reach at least."""
        centres, seen_ids, seen = shared.value
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                part = pdf.iloc[at : at + 1000]
                v = np.stack(part["v"])
                cell = (v @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                least = np.full(len(part), np.iinfo(np.int64).min)
                asks = np.flatnonzero(part["asks"])
                if len(asks) and len(seen_ids) > k:
                    scores = products(v[asks], seen)
                    scores[part["vec_id"].to_numpy()[asks][:, None] == seen_ids] = np.iinfo(np.int64).min
                    least[asks] = np.partition(scores, -k, axis=1)[:, -k]
                yield part.assign(cell=cell, away=np.sqrt(((v - centres[cell]) ** 2).sum(axis=1)), least=least)

    placed = rows.mapInPandas(place, "vec_id long, v array<double>, asks boolean, cell int, away double, least long").checkpoint()
    asked = F.when(F.col("asks"), F.col("away")), F.when(F.col("asks"), F.col("least"))
    balls = placed.groupBy("cell").agg(F.count("*"), F.max("away"), F.max(asked[0]), F.min(asked[1])).toPandas().to_numpy()
    parts, radius = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    of_cell = balls[:, 0].astype(int)
    parts[of_cell], radius[of_cell] = -(-balls[:, 1].astype(int) // block_rows), balls[:, 2]
    to = {}
    long = np.sqrt((centres**2).sum(axis=1))
    for cell, _, _, away, least in balls:
        if least is not None and least == least:
            c = int(cell)
            reach = may_reach(centres @ centres[c], long[c], away, long, radius)
            to[c] = np.flatnonzero((reach >= least) & (parts > 0))

    def deal(batches):
        """Each vector goes to one part of its cell."""
        for pdf in batches:
            salt = (mix(pdf["vec_id"].to_numpy(np.int64).view(np.uint64)) >> np.uint64(1)).astype(np.int64)
            yield pdf.assign(asks=False, part=salt % parts[pdf["cell"].to_numpy(np.int64)])

    def ask(batches):
        """Each query goes to all parts of the cells that its own cell's queries need."""
        for pdf in batches:
            for own, group in pdf.groupby("cell"):
                for cell in to[own]:
                    for part in range(parts[cell]):
                        yield group.assign(cell=cell, part=part)

    def compare(batches):
        """Hold the vectors of one part, which come first, and answer its queries as they arrive."""
        key, held, index = None, [], None
        for pdf in batches:
            for (cell, part, asks), group in pdf.groupby(["cell", "part", "asks"]):
                v, ids = np.stack(group["v"]), group["vec_id"].to_numpy(np.int64)
                if key != (cell, part):
                    key, held, index = (cell, part), [], None
                if not asks:
                    held.append((ids, v))
                elif held:
                    if index is None:
                        own_ids, own = (np.concatenate(x) for x in zip(*held))
                        index = cover_tree(own)
                    for at in range(0, len(v), 512):
                        q, q_ids = v[at : at + 512], ids[at : at + 512]
                        best = Best(k, group["least"].to_numpy(np.int64)[at : at + 512])
                        search(cover_tree(q), q, index, own, best, own_ids, q_ids)
                        yield pd.DataFrame({"query_id": q_ids[best.row], "vec_id": best.id, "score": best.score})

    columns = "vec_id long, v array<double>, asks boolean, cell int, least long, part int"
    narrow = placed.drop("away")
    dealt = narrow.mapInPandas(deal, columns).union(narrow.where("asks").mapInPandas(ask, columns))
    block = ["cell", "part"]
    found = dealt.repartition(*block).sortWithinPartitions(*block, "asks").mapInPandas(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
