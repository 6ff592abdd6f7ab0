"""Phrases whose words occur together more often than apart would explain.

A phrase can only be frequent if the phrases it starts and ends with are. So phrases are counted by
length, and each pass over the texts leaves out those whose shorter parts a bitmap of fixed size
rules out. What passes is counted exactly in quotient filters, one per task, merged by quotient.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpoint_root, ensure_workers_can_import
from .char_grams import mix
from .quotient_filter import blocks, merged, permute, read_block, restore
from .shingles import slices, utf8_column

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BITS = 26
_HELD = 1 << 20


def _texts(batches) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one language at a time, a few megabytes each."""
    for batch in slices(batches, 2000):
        lang = batch.column(1).dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            yield name, batch.column(0).filter(pa.array(lang.indices.to_numpy() == code))


def words_of(texts: pa.Array, salt: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every word of some texts in order, its id and the number of the piece it is in.

    Pieces end at ``. , ; : ! ?``, at line ends and with each text. An id is a 64-bit hash of the word
    and ``salt``.
    """
    data, offsets = utf8_column(texts)
    data = data[offsets[0] : offsets[-1]]
    if not len(data):
        return pa.array([], pa.large_binary()), np.empty(0, np.uint64), np.empty(0, np.int64)
    kind = _KIND[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets[:-1] - offsets[0]] = True
    begins = begins[:-1]
    is_word = kind == _WORD
    first = is_word & begins
    first[0] = is_word[0]
    first[1:] |= is_word[1:] & ~is_word[:-1]
    letters, starts = _LOWER[data[is_word]], np.flatnonzero(first[is_word])
    piece = np.cumsum(begins | (kind == _BREAK))[first]
    ends = np.append(starts, len(letters))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    if not len(starts):
        return words, np.empty(0, np.uint64), piece
    lengths = np.diff(ends)
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    of_byte = mix(np.arange(256, dtype=np.uint64) + np.uint64(salt))
    of_place = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    return words, mix(np.add.reduceat(of_byte[letters] * of_place[place], starts) + lengths.astype(np.uint64)), piece


def _salt(lang: str, seed: int) -> int:
    return int(mix(np.frombuffer(lang.encode().ljust(-(-len(lang.encode()) // 8) * 8 or 8), "<u8").cumsum() + np.uint64(seed))[-1])


def _count_words(docs: DataFrame, seed: int) -> DataFrame:
    schema = pa.schema([("lang", pa.string()), ("id", pa.int64()), ("word", pa.string()), ("n", pa.int64())])

    def count(batches):
        for lang, texts in _texts(batches):
            words, ids, _ = words_of(texts, _salt(lang, seed))
            known, at, n = np.unique(ids, return_index=True, return_counts=True)
            own = words.take(pa.array(at)).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(known.view(np.int64)), own, pa.array(n)], schema=schema)

    found = docs.mapInArrow(count, "lang string, id long, word string, n long")
    return found.groupBy("lang", "id", "word").agg(F.sum("n").alias("n")).checkpoint()


def _bitmap(keys: DataFrame) -> np.ndarray:
    """2^26 bits, of which those are set that the first numbers of the given keys lead to."""
    slot = F.shiftrightunsigned("key", 64 - _BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    found = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (_BITS - 6), np.int64)
    bitmap[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def _count_phrases(docs: DataFrame, seed: int, length: int, shorter: DataFrame, min_count: int, quotient_bytes: int) -> DataFrame:
    """Phrases of ``length`` words that occur ``min_count`` times; ``shorter`` are those with one word less."""
    packed = np.packbits(_bitmap(shorter), bitorder="little")
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def count(batches):
        may_be = np.unpackbits(shared.value, bitorder="little").view(bool)
        keys, counts, new = np.empty((0, length), np.uint64), np.empty(0, np.int64), []

        def rows():
            cut = [*blocks(keys, counts, quotient_bytes)]
            types = {"quotient": pa.int64(), "remainders": pa.binary(), "counts": pa.binary()}
            columns = [pa.array([row[i] for row in cut], kind) for i, kind in enumerate(types.values())]
            return pa.RecordBatch.from_arrays(columns, names=list(types))

        for lang, texts in _texts(batches):
            _, ids, piece = words_of(texts, _salt(lang, seed))
            n = len(ids) - length + 1
            if n < 1:
                continue
            parts = np.stack([ids[j : j + n + 1] for j in range(length - 1)], axis=1)
            frequent = may_be[permute(parts)[:, 0] >> np.uint64(64 - _BITS)]
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:n] == piece[length - 1 :]))
            new.append(permute(np.stack([ids[at + j] for j in range(length)], axis=1)))
            if sum(map(len, new)) >= _HELD:
                keys, counts = merged(np.concatenate([keys, *new]), np.concatenate([counts, np.ones(sum(map(len, new)), np.int64)]))
                new = []
            if len(keys) >= _HELD:
                yield rows()
                keys, counts = keys[:0], counts[:0]
        keys, counts = merged(np.concatenate([keys, *new]), np.concatenate([counts, np.ones(sum(map(len, new)), np.int64)]))
        yield rows()

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        read = [read_block(*row, quotient_bytes) for row in pdf.itertuples(index=False)]
        keys, counts = merged(*(np.concatenate(x) for x in zip(*read)))
        often = counts >= min_count
        ids = restore(keys[often]).view(np.int64)
        return pd.DataFrame({"key": keys[often, 0].view(np.int64), "ids": pd.Series(list(ids), dtype=object), "n": counts[often]})

    found = docs.mapInArrow(count, "quotient long, remainders binary, counts binary")
    return found.groupBy("quotient").applyInPandas(merge, "key long, ids array<long>, n long").checkpoint()


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their weakest cut binds.

    Reads ``text`` and ``lang``; a null language counts as ``und``, a null text as empty. A-Z count as
    a-z. A phrase has 2 to ``max_words`` words within one piece (see ``words_of``) and occurs ``a`` times,
    ``min_count`` at least, overlaps included. Cut in two parts that occur ``l`` and ``r`` times, it scores
    ``floor(1000 * a * n / (l * r))``, where ``n`` counts all words of the language; its lowest cut
    counts, the first of equal ones. Phrases that lie within a longer one which makes up ``covered`` per
    cent of their occurrences are left out. Ties go to the larger ``a``, then to the smaller phrase by
    bytes. Returns ``(lang, rank, phrase, a, l, r, n, score)``; no frequent phrase, no row.

    Word ids are hashes. Should a frequent word share its id with another word, all words get new ids.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ensure_workers_can_import(spark)
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    for seed in range(8):
        counted = _count_words(docs, seed)
        shared = counted.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("most"))
        if shared.where((F.col("words") > 1) & (F.col("most") >= min_count)).isEmpty():
            break
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counted.where(F.col("n") >= min_count)
    n_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    quotient_bytes = next(b for b in (1, 2, 3, 4) if n_words >> 8 * b < _HELD or b == 4)
    levels = [words.select(F.col("id").alias("key"), F.array("id").alias("ids"), "n")]
    for length in range(2, max_words + 1):
        levels.append(_count_phrases(docs, seed, length, levels[-1], min_count, quotient_bytes))
    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.union(level)
    phrases = phrases.select("ids", F.col("n").alias("a"))

    size = F.size("ids")
    within = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda at: F.slice("ids", at, m))
        )
    )
    parts = phrases.where(size > 2).select(F.explode(within).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    alone = phrases.join(parts, "ids", "left").where(f"longer is null or 100 * longer < {int(covered)} * a").drop("longer")

    every = phrases.union(levels[0].select("ids", "n"))
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    cuts = alone.select("ids", "a", cut).select(
        "ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, size).alias("right")
    )
    cuts = cuts.join(every.toDF("left", "l"), "left").join(every.toDF("right", "r"), "right")
    names = alone.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    names = names.groupBy("ids").agg(
        F.first("lang").alias("lang"), F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")
    )
    exact = "cast((1000 * cast({} as decimal(17, 0)) * cast({} as decimal(17, 0))) div (cast({} as decimal(18, 0)) * cast({} as decimal(18, 0))) as long)"
    scored = (
        cuts.join(names, "ids")
        .join(sizes, "lang")
        .withColumn("score", F.expr(exact.format("a", "total", "l", "r")))
        .groupBy("ids", "lang", "phrase", "a", "total")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
