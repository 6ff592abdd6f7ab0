"""Approximate nearest neighbours by cosine, found along shifted Hilbert curves.

Vectors are projected on their main axes and put in order along several Hilbert curves, each
over turned and shifted axes, so that neighbours which one curve tears apart lie close on
another. A query is compared with the blocks of each curve around its own place, and the best
of all curves are merged.

How wide the windows must be depends on the data: where vectors form clusters, narrow ones do;
where they spread evenly over many dimensions, a curve can't keep neighbours together and the
windows grow to a good part of the table. So the width is measured: on a sample, against brute
force, it is set to what the wanted recall takes.

Equal vectors share a block on every curve, however many there are. As ties go to the smaller id,
only the first few of them can be among anyone's nearest, and one search answers for all that ask.
Vectors that differ but lie in one cell of the grid can still fill a block; it is dealt out in
parts, and queries go to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root, ensure_workers_can_import
from .char_grams import mix
from .hilbert import hilbert_keys

_AXES, _BITS = 8, 7


@dataclass
class CurveIndex:
    """Projection, curves and the curve positions that separate each curve's blocks.

    ``parts`` says for each curve and block into how many parts its vectors are dealt.
    """

    centre: np.ndarray
    axes: np.ndarray
    turns: np.ndarray
    shifts: np.ndarray
    span: float
    bounds: np.ndarray
    reach: int
    parts: np.ndarray

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """The place of each vector (row) on each curve (column)."""
        flat = (_unit(vectors) - self.centre) @ self.axes
        cells = [((flat @ t + s) / (2 * self.span) * (1 << _BITS)).clip(0, (1 << _BITS) - 1) for t, s in zip(self.turns, self.shifts)]
        return np.stack([hilbert_keys(c.astype(np.int64), _BITS) for c in cells], axis=1)

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        keys = self.positions(vectors)
        return np.stack([np.searchsorted(b, keys[:, c], side="right") for c, b in enumerate(self.bounds)], axis=1)

    def around(self, curve: int, own: np.ndarray):
        """``(which, block)`` for the blocks within reach of each block in ``own``, none twice.

        Where one curve position fills several blocks, the last of them holds all its vectors and
        stands for the others.
        """
        bounds, before = self.bounds[curve], np.full(len(own), -1)
        holder = np.append(0, np.searchsorted(bounds, bounds, side="right"))
        for step in range(-self.reach, self.reach + 1):
            to = holder[np.clip(own + step, 0, len(bounds))]
            new = np.flatnonzero(to != before)
            yield new, to[new]
            before = to


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_curves(sample: np.ndarray, rows: int, k: int, recall: float, curves: int = 8, block_rows: int = 2000, seed: int = 5) -> CurveIndex:
    """Lay the curves through a sample of a table of ``rows`` vectors and measure the windows.

    For up to 300 sampled queries the true ``k`` neighbours within the sample are found by brute
    force. The windows reach as far as ``recall`` of them lie on their nearest curve, and over
    one block at least.
    """
    rng = np.random.default_rng(seed)
    unit = _unit(sample)
    centre = unit.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((unit - centre).T).reshape(unit.shape[1], -1))
    axes = np.pad(axes[:, ::-1][:, :_AXES], ((0, 0), (0, max(0, _AXES - axes.shape[1]))))
    turns = np.stack([np.linalg.qr(rng.normal(size=(_AXES, _AXES)))[0] for _ in range(curves)])
    span = float(np.sqrt((((unit - centre) @ axes) ** 2).sum(axis=1)).max()) * 2 or 1.0
    shifts = span / 2 + rng.random((curves, _AXES)) * span
    index = CurveIndex(centre, axes, turns, shifts, span, np.empty((curves, 0)), 0, np.ones((curves, 1), np.int64))
    keys = index.positions(sample)
    blocks = max(1, -(-rows // block_rows))
    index.bounds = np.quantile(keys, np.arange(1, blocks) / blocks, axis=0, method="nearest").T.reshape(curves, -1)
    filled = np.stack([np.bincount(b, minlength=blocks) for b in index.blocks(sample).T])
    index.parts = np.maximum(1, np.ceil(filled * (rows / len(sample) / (2 * block_rows))).astype(np.int64))
    ranks = keys.argsort(axis=0, kind="stable").argsort(axis=0)
    queries = rng.permutation(len(unit))[:300]
    near = unit[queries] @ unit.T
    near[np.arange(len(queries)), queries] = -2
    top = np.argsort(-near, axis=1)[:, : min(k, len(unit) - 1)]
    apart = np.abs(ranks[top] - ranks[queries][:, None]).min(axis=2) / len(unit)
    share = float(np.quantile(apart, recall)) if apart.size else 1.0
    index.reach = max(1, int(np.ceil(share * blocks)))
    return index


def _best(ids: np.ndarray, candidates: np.ndarray, keys: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` candidates nearest to each query; all vectors have length one."""
    found = []
    for key, q in zip(keys, queries):
        rough = candidates @ q
        least = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
        at = np.flatnonzero(rough >= least - 1e-9)
        score = (candidates[at] * q).sum(axis=1)
        best = np.lexsort((ids[at], -score))[:k]
        found.append(pd.DataFrame({"query": key, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(found)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, sample_rows: int = 20_000
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query row.

    Reads ``vec_id`` and ``embedding``. Nearness is the cosine in double precision; ties go to
    the smaller id. Vectors that are null, zero, of another length than most or hold nulls or
    numbers that are not finite take no part, nor do rows without an id. A query has fewer rows
    if there are fewer candidates. Curves are laid through about ``sample_rows`` vectors; all
    are indexed. Vectors with equal 64-bit hashes count as equal.
    """
    spark = vectors.sparkSession
    ensure_workers_can_import(spark)
    checkpoint_root(spark)
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    vectors = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .where("vec_id is not null and v is not null")
        .where(usable)
    )
    lengths = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = lengths["n"]
    vectors = vectors.where(F.size("v") == width).withColumn("query", F.xxhash64("v"))
    equal = Window.partitionBy("query").orderBy("vec_id")
    # A query may be among the first k + 1 itself, which leaves k others.
    firsts = vectors.withColumn("_place", F.dense_rank().over(equal)).where(F.col("_place") <= k + 1)
    firsts = firsts.dropDuplicates(["query", "vec_id"]).select("vec_id", "v").checkpoint()
    queries = vectors.where("is_query")
    asked = queries.withColumn("_place", F.row_number().over(equal)).where("_place = 1").select("query", "v")
    rows = firsts.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < min(1.0, sample_rows / rows) * 1_000_000
    sample = firsts.where(chosen).select("v").toPandas()["v"]
    index = fit_curves(np.stack(sample) if len(sample) else np.eye(width), rows, k, recall)

    def deal(batches):
        """Each vector goes to one part of its block on every curve."""
        for pdf in batches:
            if len(pdf):
                salt = mix(pdf["id"].to_numpy(np.int64).view(np.uint64)) >> np.uint64(1)
                for curve, own in enumerate(index.blocks(np.stack(pdf["v"])).T):
                    yield pdf.assign(asks=False, curve=curve, block=own, part=salt.astype(np.int64) % index.parts[curve, own])

    def ask(batches):
        """Each query goes to all parts of its own block and of those around it."""
        for pdf in batches:
            if not len(pdf):
                continue
            for curve, own in enumerate(index.blocks(np.stack(pdf["v"])).T):
                for which, to in index.around(curve, own):
                    parts = index.parts[curve, to]
                    for part in range(parts.max(initial=0)):
                        there = parts > part
                        yield pdf.iloc[which[there]].assign(asks=True, curve=curve, block=to[there], part=part)

    def compare(batches):
        """Hold the vectors of one part, which come first, and answer its queries as they arrive."""
        group, held, own = None, [], None
        for pdf in batches:
            keys, asks = pdf[["curve", "block", "part"]].to_numpy(), pdf["asks"].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(pdf)]) if len(pdf) else []:
                if group != tuple(keys[a]):
                    group, held, own = tuple(keys[a]), [], None
                ids, v = pdf["id"].to_numpy()[a:b], pdf["v"].to_numpy()[a:b]
                if not asks[a]:
                    held.append((ids, np.stack(v)))
                elif held:
                    if own is None:
                        own = np.concatenate([x for x, _ in held]), _unit(np.concatenate([x for _, x in held]))
                    yield _best(*own, ids, _unit(np.stack(v)), k + 1)

    columns = "id long, v array<double>, asks boolean, curve int, block int, part int"
    dealt = firsts.withColumnRenamed("vec_id", "id").mapInPandas(deal, columns)
    dealt = dealt.union(asked.withColumnRenamed("query", "id").mapInPandas(ask, columns))
    part = ["curve", "block", "part"]
    found = dealt.repartition(*part).sortWithinPartitions(*part, "asks").mapInPandas(compare, "query long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = (
        found.groupBy("query", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.select("query", F.col("vec_id").alias("query_id"))
        .distinct()
        .join(near, "query")
        .select("query_id", F.posexplode(others).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
    )
