"""Near-duplicate documents by MinHash, with odd sketches to judge candidates.

1. Every document becomes a set of word shingles, a MinHash sample of it, a few band keys and
   an odd sketch: each sampled value flips one bit of a short bitmap, so that the bits in which
   two bitmaps differ tell how many samples differ. At high similarity this is more exact than
   comparing a few samples, and costs eight words.
2. Documents with equal sets are joined at once; one of them stands for all.
3. Within the documents that share a band key, the sketches' estimates choose at most one link
   per document, to an early or to the most similar one, instead of all pairs. Links are confirmed on
   the full sets.
4. Where the sketches leave it open whether such documents link different components, their full
   sets meet in the same groups. They are compared there, and a group returns only the links that
   join components, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, ensure_workers_can_import
from .char_grams import mix
from .components import connected_components
from .prefilter import may_match
from .shingles import shingle_sets, slices

BANDS, ROWS = 24, 6
SAMPLES_PER_WORD = 36  # sampled values for each 64 bits of an odd sketch
SKETCH = 8  # words of an odd sketch
_MARGIN = 0.1  # four standard deviations of what two sketches say about a pair at the threshold
_CLEAR = 0.03
_BLOCK = 1024
_SEEDS = mix(np.arange(1, 2 * SKETCH * SAMPLES_PER_WORD + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)).reshape(2, -1)
_FACTOR, _SHIFT = _SEEDS[0] | np.uint64(1), _SEEDS[1]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    lowest = np.full(len(_FACTOR), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024, None] * _FACTOR + _SHIFT
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which every sampled value flips the bit it hashes to."""
    size = 64 * SKETCH
    bit = mix(samples ^ _SHIFT) % np.uint64(size)
    odd = np.bincount(bit.astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def similarity(differing_bits: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that explains so many differing bits of two odd sketches."""
    size = 64 * SKETCH
    share = np.minimum(2 * differing_bits / size, 1 - 1 / size)
    return 1 + size / (4 * SKETCH * SAMPLES_PER_WORD) * np.log(1 - share)


def similar_sets(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the ``others`` are at least ``percent`` per cent similar to ``own``; no set is empty."""
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    hits = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    common = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(own) + sizes - common)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()), ("set_key2", pa.int64())]
        + [("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))]
    )

    def describe(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)):
                if not len(own):
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                samples = min_hashes(own)
                band = np.arange(BANDS, dtype=np.uint64)
                for row in samples[: BANDS * ROWS].reshape(BANDS, ROWS).T:
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + row)
                keys = [int(x) for x in np.array([own.sum(), np.bitwise_xor.reduce(mix(own))], np.uint64).view(np.int64)]
                rows.append((doc_id, len(own), *keys, band.view(np.int64), odd_sketch(samples).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)

    columns = "doc_id long, n_shingles long, set_key long, set_key2 long, bands array<long>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(describe, columns)


def _bucket_members(described: DataFrame) -> DataFrame:
    """Rows ``(bucket, block, doc_id, sketch)`` of band keys that several documents share.

    A bucket with many documents is dealt out in blocks, and every pair of blocks meets in one
    group, so that no group grows with the bucket.
    """
    rows = described.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return (
        rows.join(sizes, "bucket")
        .select("doc_id", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("doc_id", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(described.select("doc_id", "sketch"), "doc_id")
    )


def _in_groups(members: DataFrame, work: Callable, columns: str) -> DataFrame:
    """Rows that ``work`` makes of whole groups, given a frame of their members and where each begins and ends."""
    key = ["bucket", "low", "high"]
    members = members.repartition(*key).sortWithinPartitions(*key, "doc_id")

    def run(batches):
        held = None
        for pdf in batches:
            held = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            changes = np.flatnonzero((held[key].to_numpy()[1:] != held[key].to_numpy()[:-1]).any(axis=1)) + 1
            if len(changes):
                yield work(held.iloc[: changes[-1]], list(zip([0, *changes[:-1]], changes)))
                held = held.iloc[changes[-1] :]
        if held is not None and len(held):
            yield work(held, [(0, len(held))])

    return members.mapInPandas(run, columns)


def _sketches(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["sketch"].to_numpy()).astype(np.int64).view(np.uint64)


def _pairs(pdf: pd.DataFrame, found: list[tuple[int, int]]) -> pd.DataFrame:
    at = np.array(found, np.int64).reshape(-1, 2)
    ids = pdf["doc_id"].to_numpy(np.int64)[at]
    return pd.DataFrame({"a": ids.min(axis=1), "b": ids.max(axis=1)})


def _likely_links(members: DataFrame, floor: float) -> DataFrame:
    """Pairs ``(a, b)`` that may hold each group together, as similar as ``floor`` by their sketches."""

    def work(pdf, groups):
        sketches = _sketches(pdf)
        return _pairs(pdf, [link for a, b in groups for link in _forest(sketches[a:b], a, floor)])

    return _in_groups(members, work, "a long, b long").where("a <> b").distinct()


def _in_doubt(members: DataFrame, floor: float) -> DataFrame:
    """The members that the sketches find as similar as ``floor`` to one of another component in their group."""

    def work(pdf, groups):
        sketches, component, open_ = _sketches(pdf), pdf["component"].to_numpy(), np.zeros(len(pdf), bool)
        for a, b in groups:
            if (component[a:b] != component[a]).any():
                for i in range(a, b - 1):
                    near = (component[i:b] != component[i]) & (_estimates(sketches[i:b], 0) >= floor)
                    open_[i] |= near.any()
                    open_[i:b] |= near
        return pdf[open_]

    return _in_groups(members, work, "doc_id long, bucket long, low int, high int, sketch array<long>, component long")


def _crossing_links(members: DataFrame, floor: float, percent: int) -> DataFrame:
    """Links between components, at least ``percent`` per cent similar by the members' ``shingles``."""

    def work(pdf, groups):
        sketches, component, shingles = _sketches(pdf), pdf["component"].to_numpy(), pdf["shingles"].to_numpy()
        return _pairs(pdf, [link for a, b in groups for link in _crossing(sketches[a:b], component[a:b], shingles[a:b], a, floor, percent)])

    return _in_groups(members, work, "a long, b long").distinct()


def _estimates(sketches: np.ndarray, i: int) -> np.ndarray:
    return similarity(np.bitwise_count(sketches ^ sketches[i]).sum(axis=1))


def _forest(sketches: np.ndarray, base: int, floor: float) -> list[tuple[int, int]]:
    """Links that hold similar members together, one per member at most.

    Members that are clearly similar to an earlier one link to the earliest such, so different
    groups with the same documents find the same links. The others, as leaders, are joined by a
    maximum spanning forest, grown from one to the next.
    """
    links, leaders, outside = [], [], np.ones(len(sketches), bool)
    while outside.any():
        leader = int(outside.argmax())
        leaders.append(leader)
        outside[leader] = False
        close = np.flatnonzero(outside & (_estimates(sketches, leader) >= floor + _MARGIN + _CLEAR))
        links += [(base + leader, base + int(i)) for i in close]
        outside[close] = False
    own, at = sketches[leaders], 0
    best, parent, outside = np.full(len(own), -np.inf), np.zeros(len(own), np.int64), np.ones(len(own), bool)
    for _ in range(len(own) - 1):
        outside[at] = False
        near = _estimates(own, at)
        closer = near > best
        best[closer], parent[closer] = near[closer], at
        at = int(np.where(outside, best, -np.inf).argmax())
        if best[at] >= floor:
            links.append((base + leaders[parent[at]], base + leaders[at]))
    return links


def _crossing(sketches: np.ndarray, component: np.ndarray, shingles: np.ndarray, base: int, floor: float, percent: int) -> list[tuple[int, int]]:
    """Confirmed links between members of different components, one for each two that they join."""
    component, sets, links = component.copy(), [np.frombuffer(s, np.uint64) for s in shingles], []
    for i in range(len(sets) - 1):
        near = i + np.flatnonzero((component[i:] != component[i]) & (_estimates(sketches[i:], 0) >= floor))
        for at in range(0, len(near), 64):
            part = near[at : at + 64]
            for j in part[similar_sets(sets[i], [sets[j] for j in part], percent)]:
                if component[j] != component[i]:
                    links.append((base + i, base + int(j)))
                    component[component == component[j]] = component[i]
    return links


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``(doc_id, shingles)`` of the documents in ``wanted``, the set's sorted hashes as bytes."""

    def as_sets(batches):
        for batch in slices(batches):
            sets = [own.tobytes() for own in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    texts = may_match(docs.select("doc_id", "text"), "doc_id", wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return texts.mapInArrow(as_sets, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` per cent similar."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar_sets(np.frombuffer(x, np.uint64), [np.frombuffer(y, np.uint64)], percent)[0] for x, y in zip(a, b)], dtype="bool")

    sets = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    one, two = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(one, "a").join(two, "b").where(similar("set_a", "set_b")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100 are linked; ``component_id`` is the smallest id that links reach, and the
    document with that id is ``kept``. Documents without words are linked with nothing. Rows
    that repeat a ``doc_id`` count as one document whose copies share its result; a null id
    takes no part in links and keeps its row. The band keys find a pair at the threshold with a
    probability of 0.99999 at 85 per cent and 0.9993 at 80.
    """
    ensure_workers_can_import(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    described = _describe(docs, words).checkpoint()
    with_words = described.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_key", "set_key2"]
    firsts = with_words.groupBy(*same).agg(F.min("doc_id").alias("first"))
    equal = with_words.join(firsts, same).where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    distinct = with_words.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    members = _bucket_members(distinct).checkpoint()
    floor = percent / 100 - _MARGIN
    links = _confirmed(_likely_links(members, floor).checkpoint(), docs, words, percent).checkpoint()
    found = connected_components(links)
    component = F.coalesce("component", "doc_id").alias("component")
    labelled = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*members.columns, component)
    doubtful = _in_doubt(labelled, floor).checkpoint()
    sets = _full_sets(docs, doubtful.select("doc_id").distinct(), words)
    crossing = _crossing_links(doubtful.join(sets, "doc_id"), floor, percent)
    components = connected_components(links.union(crossing).union(equal)).withColumnRenamed("node", "doc_id")
    component_id = F.coalesce("component", "doc_id")
    return described.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )
