"""Token counts and token ids of whole texts.

A byte-level BPE tokenizer never merges across certain places, such as a single space between two
words or the end of a word before a comma, so texts are cut there: long texts need no long call, and
the tokens of a frequent part are worked out once and remembered.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_workers_can_import
from .shingles import utf8_column

_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
_REMEMBERED = 400_000


class Encoder:
    """Gives the token ids of texts as the ``tokenizers`` (.json) or ``sentencepiece`` (.model) library does.

    No special tokens are added; special strings inside a text are treated as the library does by
    default.
    """

    def __init__(self, kind: str, content: bytes):
        self.memory: dict[str, bytes] = {}
        self.cuts = False
        if kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.encode_whole = lambda texts: model.encode(list(texts), num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            import tokenizers

            spec = json.loads(content)
            split = spec.get("pre_tokenizer") or {}
            self.cuts = (
                not spec.get("normalizer")
                and not spec.get("post_processor")
                and split.get("type") == "ByteLevel"
                and split.get("use_regex", True)
                and not split.get("add_prefix_space")
                and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec["added_tokens"])
            )
            self.whole = [t["content"].encode() for t in spec["added_tokens"]]
            self.tokenizer = tokenizers.Tokenizer.from_str(content.decode())
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            self.encode_whole = lambda texts: [e.ids for e in self.tokenizer.encode_batch(list(texts), add_special_tokens=False)]

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        if not self.cuts:
            return [np.asarray(ids, "<u4") for ids in self.encode_whole(texts)]
        if not len(texts):
            return []
        part, n_parts, known = self._known(texts)
        sizes = np.array([len(ids) for ids in known], np.int64) // 4
        length = sizes[part]
        upto = np.concatenate([[0], np.cumsum(length)])
        from_known = np.repeat((np.cumsum(sizes) - sizes)[part] - upto[:-1], length) + np.arange(upto[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[from_known]
        return np.split(ids, upto[np.cumsum(n_parts)[:-1]])

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if not self.cuts or not len(texts):
            return np.array([len(ids) for ids in self.encode_whole(texts)], np.int64)
        part, n_parts, known = self._known(texts)
        upto = np.concatenate([[0], np.cumsum(np.array([len(ids) for ids in known], np.int64)[part] // 4)])
        return np.diff(upto[np.cumsum([0, *n_parts])])

    def _known(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The number of every part in order, the parts per text, and the token ids of each number."""
        data, offsets = utf8_column(pa.array(texts, pa.large_string()))
        starts = _part_starts(data, offsets, self.whole)
        ends = np.append(starts, len(data))
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.memory) > _REMEMBERED:
            self.memory.clear()
        self._learn([p for p in distinct if p not in self.memory])
        return coded.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets)), [self.memory[p] for p in distinct]

    def _learn(self, parts: list[str]) -> None:
        """Encode parts that begin with a single space as one text, and the others one by one."""
        is_spaced = [p[:1] == " " and not p[1:2].isspace() for p in parts]
        first = [p for p, spaced in zip(parts, is_spaced) if not spaced]
        for part, ids in zip(first, self.encode_whole(first)):
            self.memory[part] = _as_bytes(ids)
        spaced = list(itertools.compress(parts, is_spaced))
        for at in range(0, len(spaced), 20_000):
            group = spaced[at : at + 20_000]
            encoded = self.tokenizer.encode("".join(group), add_special_tokens=False)
            ids, begins = _as_bytes(encoded.ids), [begin for begin, _ in encoded.offsets]
            cuts = (4 * np.searchsorted(begins, np.cumsum([0, *map(len, group)]))).tolist()
            self.memory.update(zip(group, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))


def _as_bytes(ids: Sequence[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def _part_starts(data: np.ndarray, offsets: np.ndarray, whole: Sequence[bytes]) -> np.ndarray:
    """Where parts begin whose tokens do not depend on each other, in the UTF-8 bytes of texts.

    These are a single space or line end between two characters that are no white space, the character
    behind such a line end, and a sign or digit behind an ASCII letter. Strings in ``whole`` stay in one part.
    """
    first, last = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    sign = (data > 32) & (data < 127)
    letter = sign & ((data | 32) >= 97) & ((data | 32) <= 122)
    # Some characters that begin with these bytes are white space.
    doubtful = np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3])
    doubtful[2:] |= doubtful[:-2] & (data[:-2] >= 0xE1)
    doubtful[1:] |= doubtful[:-1] & (data[:-1] >= 0xC2)
    solid = sign | ((data >= 128) & ~doubtful)
    between = np.append(solid[1:], False)
    between[last] = False
    between[1:] &= solid[:-1]
    between[first] = False
    line_end = between & (data == 10)
    start = (between & (data == 32)) | line_end
    start[1:] |= line_end[:-1] | (letter[:-1] & sign[1:] & ~letter[1:])
    raw = data.tobytes() if whole else b""
    for string in whole:
        at = raw.find(string)
        while at >= 0:
            start[at + 1 : at + len(string)] = False
            at = raw.find(string, at + 1)
    start[first] = True
    return np.flatnonzero(start)


def split_words(text: str) -> list[str]:
    """Parts of a text whose tokens do not depend on each other; each keeps the space before it."""
    return _BOUNDARY.split(text)


def balanced(texts: Sequence[str], size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``size`` characters (at least one text each)."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


@functools.lru_cache(maxsize=2)
def _encoder(kind: str, content: bytes) -> Encoder:
    """One per Python worker, so that what it remembers serves all of the worker's tasks."""
    return Encoder(kind, content)


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], Encoder]:
    """A function for tasks that returns the encoder.

    The file is read once and travels to the executors, which need no copy of their own.
    """
    ensure_workers_can_import(spark)
    with open(tokenizer_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    kind = tokenizer_file.rpartition(".")[2]
    return lambda: _encoder(kind, shared.value)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of every whole text; a null text counts as empty and has none."""
    encoder = shared_encoder(spark, tokenizer_file)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        whole = texts.tolist()
        return pd.Series([n for a, b in balanced(whole) for n in encoder().counts(whole[a:b])], dtype="int64")

    return count(F.coalesce(text, F.lit("")))
