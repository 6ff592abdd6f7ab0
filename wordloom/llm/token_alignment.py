"""How the tokens of two tokenizers cover the same text, and how often they meet in a corpus.

``tokenizers`` says at which character a token ends, ``sentencepiece`` at which byte. These spans
are exact between characters; where a token ends inside one (a split multibyte character, a byte
fallback), the decoded bytes of the tokens give the place.

Neither tokenizer joins anything across the end of a word that a single space follows, so texts
are cut there, and each distinct word of a chunk of documents is aligned once.
"""

from __future__ import annotations

import collections
import functools
import itertools
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_workers_can_import, work_dir
from .shingles import slices
from .tokens import split_words

_TOGETHER = 4_000
_CHUNK = pa.schema(
    [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())), ("words", pa.binary())]
    + [("sizes", pa.binary()), ("groups", pa.binary()), ("links", pa.binary())]
    + [("pairs", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))]
)
_CHUNK_SQL = (
    "chunk long, doc_ids array<long>, n_words array<int>, words binary, sizes binary, groups binary, "
    "links binary, pairs array<long>, n array<long>"
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level tokenizers write the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level BPE tokenizer (``a``) with a sentencepiece model that has byte fallback (``b``)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        of_piece = lambda i, p: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
        self.b_bytes = [of_piece(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        self.a_bytes, self.b_bytes = (np.array([*t, None], object)[:-1] for t in (self.a_bytes, self.b_bytes))
        numbers = [str(i) for i in range(max(len(names), len(self.b_bytes)))]
        # What is written behind an id: more of the same side, the other side, the next group, the next word.
        self.written = np.array([n + sign for sign in ",|;\n" for n in numbers], object).reshape(4, -1)

    def tokens(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids and byte ends of both sides for a text that begins with a space, or None if bytes differ."""
        raw = text.encode("utf-8", "surrogatepass")
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode(text[1:], return_type="proto").pieces
        a_ids, b_ids = np.array(a.ids, np.int64), np.array([p.id for p in b], np.int64)
        if b"".join(self.a_bytes[a_ids].tolist()) != raw or b"".join(self.b_bytes[b_ids].tolist()) != raw:
            return None
        if len(raw) == len(text):
            byte_of = np.arange(len(text) + 1)
        else:
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
            byte_of = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        a_ends = _refined(byte_of[[end for _, end in a.offsets]], self.a_sizes[a_ids])
        # The space that the model adds in front is no part of its spans.
        b_ends = _refined(np.array([p.end for p in b], np.int64) + 1, self.b_sizes[b_ids])
        return a_ids, a_ends, b_ids, b_ends

    def align(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, str, np.ndarray]:
        """``(place, sizes, groups, pairs)`` of words that each begin with a space.

        The results of word ``i`` are in row ``place[i]``. ``sizes`` has the tokens of ``a``, those of ``b``,
        the groups and the links; all are 0 where bytes differ. ``groups`` has a line for each row, and
        ``pairs`` holds each link as ``a << 32 | b``, row after row.
        """
        plain = [bool(w[1:2]) and not w[1].isspace() and not w[-1].isspace() for w in words]
        whole = np.flatnonzero(plain).tolist()
        todo = [whole[i : i + _TOGETHER] for i in range(0, len(whole), _TOGETHER)] + [[i] for i, p in enumerate(plain) if not p]
        order, sizes, groups, pairs = [], [np.zeros((0, 4), np.int64)], [], [np.empty(0, np.int64)]
        while todo:
            which = todo.pop()
            found = self._together([words[i] for i in which])
            if found is None and len(which) > 1:
                half = len(which) // 2
                todo += [which[:half], which[half:]]
                continue
            own_sizes, own_groups, own_pairs = found or (np.zeros((1, 4), np.int64), "\n", pairs[0])
            order += which
            sizes.append(own_sizes)
            groups.append(own_groups)
            pairs.append(own_pairs)
        place = np.empty(len(words), np.int32)
        place[order] = np.arange(len(words))
        return place, np.concatenate(sizes), "".join(groups), np.concatenate(pairs)

    def _together(self, words: list[str]) -> tuple[np.ndarray, str, np.ndarray] | None:
        """Align words that stand side by side; None if bytes differ or a token spans two words."""
        found = self.tokens("".join(words))
        if found is None:
            return None
        a_ids, a_ends, b_ids, b_ends = found
        ends = np.cumsum([len(w.encode("utf-8", "surrogatepass")) for w in words])
        at_a, at_b, at_word = np.zeros((3, ends[-1] + 1), bool)
        at_a[a_ends], at_b[b_ends], at_word[ends] = True, True, True
        both = at_a & at_b
        if not both[ends].all():
            return None
        # Between two neighbouring ends of any tokens lies exactly one linked pair.
        before_a, before_b, before_both, before_any = (np.cumsum(x) for x in (at_a, at_b, both, at_a | at_b))
        links = np.flatnonzero(at_a | at_b)
        pairs = a_ids[(before_a - at_a)[links]] << 32 | b_ids[(before_b - at_b)[links]]
        sizes = np.stack([np.diff(x[ends], prepend=0) for x in (before_a, before_b, before_both, before_any)], axis=1)
        behind_b = np.where(both, 2 + at_word, 0)[b_ends]
        text = np.concatenate([self.written[both[a_ends].astype(int), a_ids], self.written[behind_b, b_ids]])
        group = np.concatenate([(before_both - both)[a_ends], (before_both - both)[b_ends]])
        return sizes, "".join(text[np.argsort(group, kind="stable")].tolist()), pairs


def _refined(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ends by span, but by decoded bytes for tokens that end inside a character."""
    decoded = np.cumsum(sizes)
    return np.where(spans == decoded, spans, decoded)


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little space: all lowest bytes first, then all second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<i4").ravel()


def _chunk_row(number: int, docs: list[tuple[int, np.ndarray]], words: dict[str, int], aligner: Aligner) -> pa.RecordBatch:
    """The row of a chunk whose documents give the numbers of their words. Empties ``words`` to save memory."""
    known = list(words)
    words.clear()
    place, sizes, groups, links = aligner.align(known)
    del known
    word = place[np.concatenate([codes for _, codes in docs])]
    pairs, link = np.unique(links, return_inverse=True)
    # A text with a word whose bytes differ has no tokens at all.
    n_words = np.array([len(codes) for _, codes in docs])
    lost = np.repeat(_sums(sizes[word, 0] == 0, n_words) > 0, n_words)
    word, n_words = word[~lost], np.where(_sums(lost, n_words) > 0, 0, n_words)
    times = np.repeat(np.bincount(word, minlength=len(sizes)), sizes[:, 3])
    n = np.bincount(link, times, minlength=len(pairs)).astype(np.int64)
    columns = [[number], [[d for d, _ in docs]], [n_words], [_packed(word)], [_packed(sizes.ravel())], [zstandard.compress(groups.encode())]]
    columns += [[_packed(link)], [pairs], [n]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CHUNK)], schema=_CHUNK)


def _numbering() -> dict[str, int]:
    """A dictionary that numbers its keys from 0 as they are looked up."""
    return collections.defaultdict(itertools.count().__next__)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over neighbouring runs of the given lengths; an empty run has the sum 0."""
    upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return upto[ends] - upto[ends - lengths]


def _looked_up(pairs: np.ndarray, known: np.ndarray, totals: np.ndarray, into: np.ndarray) -> None:
    """Write the totals of those ``pairs`` into ``into`` that are among the sorted ``known`` ones."""
    if len(known):
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        found = known[at] == pairs
        into[found] = totals[at[found]]


def _summaries(batches: Iterator[pa.RecordBatch], usual: tuple[np.ndarray, np.ndarray], best_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents of each chunk, once the corpus-wide counts of its pairs are known.

    ``usual`` holds sorted pairs and their totals; the totals of all others come with the chunk.
    ``best_of`` has the highest total of each id of ``b``.
    """
    for batch in slices(batches, 1):
        row = {name: batch.column(i)[0] for i, name in enumerate(batch.schema.names)}
        n_words = row["n_words"].values.to_numpy()
        word = _unpacked(row["words"].as_py())
        link = _unpacked(row["links"].as_py())
        sizes = _unpacked(row["sizes"].as_py()).reshape(-1, 4)
        pairs = row["pairs"].values.to_numpy()
        count = np.zeros(len(pairs), np.int64)
        _looked_up(pairs, *usual, count)
        if row["counts"].is_valid:
            rare = row["counts"].values
            _looked_up(pairs, *(rare.field(name).to_numpy(zero_copy_only=False) for name in ("pair", "total")), count)
        best = best_of[pairs & 0xFFFFFFFF]
        of_word = [sizes[:, i] for i in range(4)] + [_sums(x[link], sizes[:, 3]) for x in (count == best, count)]
        numbers = [pa.array(_sums(x[word], n_words), pa.int64()) for x in of_word]
        groups, ends = np.array(zstandard.decompress(row["groups"].as_py()).decode().split("\n"), object), np.cumsum(n_words)
        texts = pa.array([";".join(groups[word[end - n : end]]) for end, n in zip(ends, n_words)], pa.string())
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
        done = pa.RecordBatch.from_arrays([row["doc_ids"].values, *numbers, texts], names=names)
        yield from slices([done], 2000)


def _usual_pairs(totals: DataFrame, most: int) -> DataFrame:
    """Those pairs of ``totals`` that occur in most chunks, never more than ``most``."""
    step = F.floor(F.log2("n_chunks") * 4).cast("int")
    kept, least = 0, None
    # One row per quarter of a power of two.
    for row in totals.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        kept += row["count"]
        if kept > most:
            break
        least = row["step"]
    return totals.where(F.lit(False) if least is None else step >= least).select("pair", "total")


def shared_aligner(docs: DataFrame, byte_level_file: str, piece_file: str) -> Callable[[], Aligner]:
    """A function for tasks that returns the aligner; the two files travel to the executors once."""
    ensure_workers_can_import(docs.sparkSession)
    contents = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as f:
            contents.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(contents)
    return lambda: _aligner(*shared.value)


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, chunk_chars: int = 12_000_000, usual_pairs: int = 500_000
) -> DataFrame:
    """The token groups of every document of ``docs`` (``doc_id``, ``text``), and how usual its links are.

    Both sides read a space and then the text. A group ends wherever tokens of both sides end.
    ``groups`` writes them as ``a1,a2|b1;a3|b2,b3`` in text order. A link is a token of ``a`` and one of
    ``b`` that share bytes; ``count_sum`` adds up how many links of the whole corpus have the same two
    ids, and ``n_best`` counts the links that are the most frequent ones of their ``b`` id.

    Texts that are null or empty, or that one side does not give back byte for byte, have no tokens:
    zeros and an empty ``groups``. Every row counts, also repeated ones and those without an id.

    Documents are aligned once, in chunks of about ``chunk_chars`` characters that lie in a table in
    the shared folder. Only the distinct pairs of each chunk are counted. Totals of the pairs that occur
    in most chunks, at most ``usual_pairs``, travel to all tasks; the others are joined to their chunks.
    """
    aligner = shared_aligner(docs, byte_level_file, piece_file)

    def chunks(batches):
        held, size, number, words = [], 0, TaskContext.get().partitionId() << 32, _numbering()
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = split_words(" " + text) if text else []
                held.append((doc_id, np.fromiter(map(words.__getitem__, own), np.int32, len(own))))
                size += len(text or "")
                if size >= chunk_chars:
                    yield _chunk_row(number, held, words, aligner())
                    held, size, number, words = [], 0, number + 1, _numbering()
        if held:
            yield _chunk_row(number, held, words, aligner())

    spark = docs.sparkSession
    path = work_dir(spark, "align_tokens")
    docs.select("doc_id", "text").mapInArrow(chunks, _CHUNK_SQL).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(_CHUNK_SQL).parquet(path)
    asked = aligned.select(F.inline(F.arrays_zip("pairs", "n"))).where("n > 0")
    totals = asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("n").alias("total"), F.count("*").alias("n_chunks")).checkpoint()
    usual = _usual_pairs(totals, usual_pairs)
    # One row per id of the second vocabulary at most.
    best = totals.groupBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")).agg(F.max("total").alias("best")).toArrow()
    best_of = np.zeros(aligner().b.get_piece_size(), np.int64)
    best_of[best["b"].to_numpy()] = best["best"].to_numpy()
    table = usual.orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(((table["pair"].to_numpy(), table["total"].to_numpy()), best_of))

    every = aligned.select("chunk", F.explode("pairs").alias("pair"))
    rare = every.join(F.broadcast(usual.select("pair")), "pair", "left_anti").join(totals.select("pair", "total"), "pair")
    counts = rare.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("pair", "total"))).alias("counts"))
    joined = aligned.drop("n").join(counts, "chunk", "left")
    return joined.mapInArrow(lambda batches: _summaries(batches, *shared.value), _RESULT)
