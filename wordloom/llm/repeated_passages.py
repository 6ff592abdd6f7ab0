"""Removing passages that occur earlier in the corpus, byte by byte.

Every string of ``length`` bytes that also starts earlier is removed. Comparing all suffixes of
a large corpus is out of reach, so text that can't repeat is set aside first:

1. Of the short grams inside a ``length``-byte window, the one with the smallest hash is its
   anchor. Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a
   document becomes a few units: runs of windows around one anchor.
2. Units with equal content are copies; all but the first go as a whole. Where one anchor has
   several different units, their windows may still repeat each other in part.
3. The text of those units is sorted in shards of equal anchors: a suffix array and the common
   prefixes of neighbours in it show which windows are equal.

A passage that very many documents hold after different text gives one anchor as many different
units, too many for a shard. Their windows are dealt out one by one, by a hash of their whole
content: of equal windows all but the first are repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root, ensure_workers_can_import
from .char_grams import mix
from .shingles import utf8_column
from .suffixes import common_prefixes, suffix_array

_GRAM = 32
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20
_SHARD = 1 << 22
_MANY = 1 << 13  # units of one anchor from which on their windows are dealt out one by one
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``_GRAM`` bytes from every position on."""
    gram, width = _BYTE[data], 1
    while width < _GRAM:
        gram = gram[:-width] * np.uint64(pow(_BASE, width, 2**64)) + gram[width:]
        width *= 2
    return mix(gram)


def find_units(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, content, document, start, windows)`` of all units of a column of texts."""
    found = []
    for at in range(int(offsets[0]), int(offsets[-1]) - length + 1, _SLICE):
        part = data[at : min(int(offsets[-1]), at + _SLICE + length - 1)]
        gram = _grams(part)
        order = gram & np.uint64(0xFFFFFFFF00000000) | np.arange(len(gram), dtype=np.uint64)
        anchor = (_lowest(order, length - _GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.arange(len(anchor))
        document = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, at, at + len(anchor))))
        inside = start + at + length <= offsets[document + 1]
        start, anchor, document = start[inside], anchor[inside], document[inside]
        if not len(start):
            continue
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])])
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(start)))
        start, anchor, document = start[first], anchor[first], document[first]
        content = mix((windows * 1024 + anchor - start).astype(np.uint64))
        last = start + windows - 1 + length - _GRAM
        for j in range(-(-(2 * length) // _GRAM)):
            content = mix(content * np.uint64(_BASE) + gram[np.minimum(start + _GRAM * j, last)])
        found.append((gram[anchor].view(np.int64), content.view(np.int64), document, start + at - offsets[document], windows))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(x) for x in zip(*found))


def _units(docs: DataFrame, length: int) -> DataFrame:
    """One row per unit. Units that a batch has seen before are marked as copies at once, so that
    a passage in very many documents reaches the shuffle once per batch; they get a random anchor."""

    def units(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            anchor, content, document, start, windows = find_units(*utf8_column(batch.column(1)), length)
            order = np.lexsort((start, ids[document], content, anchor))
            a, c = anchor[order], content[order]
            copy = np.concatenate([[False], (a[1:] == a[:-1]) & (c[1:] == c[:-1])])[: len(a)]
            a = np.where(copy, mix(order.astype(np.uint64)).view(np.int64), a)
            columns = [a, c, ids[document[order]], start[order], windows[order].astype(np.int32), copy]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "content", "doc_id", "start", "windows", "copy"])

    schema = "anchor long, content long, doc_id long, start long, windows int, copy boolean"
    return docs.mapInArrow(units, schema)


def _repeated_windows(fragments: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of windows in the fragments of one shard that also start earlier in it."""
    fragments = fragments.sort_values(["doc_id", "start"])
    sizes = fragments["bytes"].str.len().to_numpy() + 1
    raw = np.frombuffer(b"\0".join([*fragments["bytes"], b""]), np.uint8)
    data = np.where(raw == 255, 254, raw) + 1  # no UTF-8 text has the bytes 254 and 255; 1 ends a fragment
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data.astype(np.uint8), length)
    shared = common_prefixes(data.astype(np.uint8), order)
    group = np.cumsum(shared[order] < length)
    first = np.full(group[-1] + 1, len(data))
    np.minimum.at(first, group, order)
    place = np.arange(len(data))
    of = np.repeat(np.arange(len(sizes)), sizes)
    window = place - begins[of] + length < sizes[of]
    earliest = np.empty(len(data), np.int64)
    earliest[order] = first[group]
    again = np.flatnonzero(window & (earliest < place))
    if not len(again):
        return pd.DataFrame({"doc_id": [], "start": [], "end": []}, dtype="int64")
    cut = np.flatnonzero((again[1:] != again[:-1] + 1) | (of[again[1:]] != of[again[:-1]]))
    a, b = again[np.concatenate([[0], cut + 1])], again[np.append(cut, len(again) - 1)]
    shift = fragments["start"].to_numpy()[of[a]] - begins[of[a]]
    return pd.DataFrame({"doc_id": fragments["doc_id"].to_numpy()[of[a]], "start": a + shift, "end": b + shift + length})


def _single_windows(units: list[tuple[int, int, bytes]], length: int) -> pd.DataFrame:
    """The windows of units ``(doc_id, start, bytes)``, each with a hash of its content as ``anchor``.

    Windows that repeat one of the same units are known as repeats at once. Runs of them become
    one row with an ``end`` and a random anchor, so that a window in very many documents reaches
    the shuffle once per call.
    """
    sizes = np.array([len(data) for _, _, data in units])
    gram = _grams(np.frombuffer(b"".join(data for _, _, data in units), np.uint8))
    count = len(gram) - (length - _GRAM)
    key = np.zeros(count, np.uint64)
    for at in [*range(0, length - _GRAM, _GRAM), length - _GRAM]:
        key = mix(key * np.uint64(_BASE) + gram[at : at + count])
    of = np.repeat(np.arange(len(sizes)), sizes)[:count]
    at = np.arange(count) - (np.cumsum(sizes) - sizes)[of]
    inside = at + length <= sizes[of]
    key, of, at = key[inside].view(np.int64), of[inside], at[inside]
    doc_id = np.array([x for x, _, _ in units], np.int64)[of]
    start = np.array([x for _, x, _ in units], np.int64)[of] + at
    order = np.lexsort((start, doc_id, key))
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    new = np.flatnonzero(~again)
    rows = [pd.DataFrame({"anchor": key[new], "doc_id": doc_id[new], "start": start[new], "end": 0})]
    known = np.flatnonzero(again)
    if len(known):
        cut = np.flatnonzero((known[1:] != known[:-1] + 1) | (of[known[1:]] != of[known[:-1]]))
        a, b = known[np.append(0, cut + 1)], known[np.append(cut, len(known) - 1)]
        spread = mix((doc_id[a] * 1024 + start[a]).view(np.uint64)).view(np.int64)
        rows.append(pd.DataFrame({"anchor": spread, "doc_id": doc_id[a], "start": start[a], "end": start[b] + length}))
    return pd.concat(rows, ignore_index=True).assign(bytes=None)


def _compare_fragments(fragments: DataFrame, length: int) -> DataFrame:
    def compare(batches):
        held, size, last = [], 0, None
        for pdf in batches:
            single = pdf["bytes"].isna()
            if single.any():
                windows = pdf.loc[single, ["anchor", "doc_id", "start", "end"]]
                yield windows.loc[windows["end"] > 0, ["doc_id", "start", "end"]]
                windows = windows[windows["end"] == 0]
                if len(windows):
                    key = windows["anchor"].to_numpy()
                    again = windows[np.append(key[0] == last, key[1:] == key[:-1])]
                    yield again[["doc_id", "start"]].assign(end=again["start"] + length)
                    last = key[-1]
                pdf = pdf[~single]
            held.append(pdf)
            size += int(pdf["bytes"].str.len().sum())
            if size < _SHARD:
                continue
            rows = pd.concat(held, ignore_index=True)
            whole = rows["anchor"] != rows["anchor"].iat[-1]
            if whole.any():
                yield _repeated_windows(rows[whole], length)
                rows = rows[~whole]
            held, size = [rows], int(rows["bytes"].str.len().sum())
        if held and sum(map(len, held)):
            yield _repeated_windows(pd.concat(held, ignore_index=True), length)

    in_order = fragments.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return in_order.mapInPandas(compare, "doc_id long, start long, end long")


def _marked_units(docs: DataFrame, length: int) -> DataFrame:
    """The units that are copies or share their anchor with different ones.

    ``kind`` is "c" for copies and "m" for units of an anchor that has very many, else "f".
    """
    same_anchor = Window.partitionBy("anchor")
    in_order = same_anchor.orderBy("content", "doc_id", "start")
    kind = F.when(F.col("copy"), "c").when(F.col("n") > _MANY, "m").otherwise("f")
    return (
        _units(docs, length)
        .withColumn("copy", F.col("copy") | F.coalesce(F.lag("content").over(in_order) == F.col("content"), F.lit(False)))
        .withColumn("varies", F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
        .withColumn("n", F.count("*").over(same_anchor))
        .where("copy or varies")
        .select("anchor", "doc_id", "start", "windows", kind.alias("kind"))
    )


def _fragments(docs: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """The text of units that may repeat each other in part, or their single windows where an anchor has very many."""
    unit = F.struct("anchor", "start", "windows", (F.col("kind") == "m").alias("many"))
    wanted = marked.where("kind <> 'c'").groupBy("doc_id").agg(F.collect_list(unit).alias("units"))

    def cut(batches):
        for pdf in batches:
            rows, many, size = [], [], 0
            for doc_id, text, units in zip(pdf["doc_id"], pdf["text"], pdf["units"]):
                data = (text or "").encode()
                for u in units:
                    part = data[u["start"] : u["start"] + u["windows"] + length - 1]
                    if not u["many"]:
                        rows.append((u["anchor"], doc_id, u["start"], 0, part))
                        continue
                    many.append((doc_id, u["start"], part))
                    size += len(part)
                    if size >= _SLICE:
                        yield _single_windows(many, length)
                        many, size = [], 0
            if many:
                yield _single_windows(many, length)
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "end", "bytes"])

    return docs.join(wanted, "doc_id").mapInPandas(cut, "anchor long, doc_id long, start long, end long, bytes binary")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, spans)``: the byte ranges of each document that occur earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same one.
    Ranges are structs of ``start`` and ``end`` that may overlap. ``docs`` has just ``doc_id``,
    never null, and ``text``.
    """
    ensure_workers_can_import(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    marked = _marked_units(docs, length).checkpoint()
    copies = marked.where("kind = 'c'").select("doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    spans = copies.union(_compare_fragments(_fragments(docs, marked, length), length))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the UTF-8 bytes that are left; a cut can fall inside a character. A null text
    is empty. Rows that repeat a ``doc_id`` must repeat its text and share its result. Rows
    without an id are returned whole.
    """
    docs = docs.select("doc_id", "text")
    with_id = docs.where("doc_id is not null")  # shuffled once, for the units' text and for the cut
    marked = with_id.join(repeated_spans(with_id, length), "doc_id", "left")
    without_id = docs.where("doc_id is null").withColumn("spans", F.lit(None).cast(marked.schema["spans"].dataType))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = (text or "").encode()
                left, end, count = [], 0, 0
                for start, stop in sorted((s["start"], min(s["end"], len(data))) for s in spans or []):
                    if start > end or not count:
                        left.append(data[end:start])
                        count += 1
                    end = max(end, stop)
                left.append(data[end:])
                kept = b"".join(left)
                rows.append((doc_id, kept, len(data), len(data) - len(kept), count))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return marked.union(without_id).mapInArrow(cut, schema)
