"""Packing documents into training sequences of a fixed length with little left empty.

Each task packs the documents of its own partition, so no token is shuffled. Sequences are
filled by minimum bin slack: the longest waiting piece opens a sequence, and a subset-sum
search over the lengths of the others, held as bits of one integer, finds the combination
that fills it best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .shingles import slices
from .tokens import balanced, shared_encoder

SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    + [("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def fullest(waiting: dict[int, list], capacity: int) -> list[int]:
    """Lengths, each as often as it waits at most, whose sum is the largest up to ``capacity``.

    Bit ``s`` of ``sums`` says that some combination adds up to ``s``; ``steps`` keeps the
    sums before each added piece, from which the combination is read backwards.
    """
    sums, steps, mask = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted((x for x in waiting if x <= capacity), reverse=True):
        for _ in range(min(len(waiting[length]), capacity // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Holds the pieces that wait for a sequence; ``pool`` of them give the search its choice."""

    def __init__(self, capacity: int, first_sequence: int, pool: int):
        self.capacity, self.next, self.pool = capacity, first_sequence, pool
        self.waiting: dict[int, list] = defaultdict(list)
        self.count = 0

    def add(self, piece: tuple, length: int) -> Iterator[tuple]:
        self.waiting[length].append(piece)
        self.count += 1
        if self.count >= self.pool:
            yield from self.pack(self.pool // 2)

    def pack(self, left: int = 0) -> Iterator[tuple]:
        """Close sequences until at most ``left`` pieces wait."""
        while self.count > left:
            opening = max(self.waiting)
            offset = 0
            piece = self._take(opening)
            for length in (opening, *fullest(self.waiting, self.capacity - opening)):
                yield (*(piece or self._take(length)), self.next, offset)
                piece, offset = None, offset + length
            self.next += 1

    def _take(self, length: int) -> tuple:
        own = self.waiting[length]
        piece = own.pop()
        if not own:
            del self.waiting[length]
        self.count -= 1
        return piece


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2, pool: int = 4096
) -> DataFrame:
    """Pack ``docs`` (columns ``doc_id`` and ``text``) into sequences of at most ``length`` tokens.

    A document is its tokens and ``end_id``; a null text is empty. Only documents longer than
    a sequence are cut, into whole sequences behind a shorter first piece. One row per piece:
    the document, the piece's number and place in it, its token ids (unsigned 32-bit,
    little-endian), its sequence and its place there. ``sequence_id`` is unique but not
    gap-free. Repeated rows are packed each for itself, and an empty table gives no rows.

    Each partition ends with at most a few sequences that are not full, so read the documents
    in partitions of thousands of rows.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        packer = Packer(length, TaskContext.get().partitionId() << 40, pool)

        def placed(doc_ids, texts):
            for a, b in balanced(texts):
                for doc_id, ids in zip(doc_ids[a:b], encoder()(texts[a:b])):
                    ids = ids.tobytes() + end
                    n = len(ids) // 4
                    head = n % length
                    cuts = [0, *range(head or length, n + 1, length)]
                    for piece, (at, to) in enumerate(zip(cuts, cuts[1:])):
                        yield from packer.add((doc_id, piece, at, to - at, ids[4 * at : 4 * to]), to - at)

        for batch in slices(batches, 1000):
            yield from _batches(placed(batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]))
        yield from _batches(packer.pack())

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batches(rows: Iterator[tuple], size: int = 1024) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ARROW)], schema=_ARROW)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ARROW)], schema=_ARROW)
