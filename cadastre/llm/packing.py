"""Packs tokenised examples into fixed-size training sequences.

Vector bin packing: a sequence has room for so many tokens, examples and
loss-bearing tokens at once, and the next example is the one whose demand has the
largest dot product with the room that is left. Each task packs its own rows as
they stream by, from a bounded window of waiting examples, so nothing is shuffled
and no task holds more than the window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.llm.tokens import pack_ids, text_encoder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    examples: int = 512
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.examples, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass
class _Waiting:
    """The part of an example that has no place yet: ids[start:], with loss from `loss_from` on."""

    doc_id: int | None
    ids: bytes
    start: int
    loss_from: int

    @property
    def tokens(self) -> int:
        return len(self.ids) // 4 - self.start

    @property
    def loss(self) -> int:
        return len(self.ids) // 4 - max(self.start, self.loss_from)


class SequencePacker:
    """Packs the examples of one task; `add` and `finish` yield closed sequences as lists of
    (doc_id, start, length, loss tokens, ids of the whole example)."""

    def __init__(self, limits: Limits, window: int = 512):
        self.limits, self.window = limits, window
        self.capacity = np.array([limits.tokens, limits.examples, limits.loss_tokens], dtype=float)
        self.waiting: list[_Waiting] = []
        self.demand = np.zeros((window + 1, 3))
        self.room, self.open = self.capacity.copy(), []

    def add(self, doc_id: int | None, ids: bytes, loss_from: int = 0) -> Iterator[list]:
        item = _Waiting(doc_id, ids, 0, loss_from)
        while item.tokens > self.limits.tokens or item.loss > self.limits.loss_tokens:
            yield [self._cut(item, self.capacity)]
        self._wait(item)
        while len(self.waiting) > self.window:
            yield from self._place()

    def finish(self) -> Iterator[list]:
        while self.waiting:
            yield from self._place()
        yield from _powers_of_two(self.open, self.limits.tokens)
        self.room, self.open = self.capacity.copy(), []

    def _wait(self, item: _Waiting) -> None:
        self.demand[len(self.waiting)] = item.tokens, 1, item.loss
        self.waiting.append(item)

    def _take(self, at: int) -> _Waiting:
        item, last = self.waiting[at], self.waiting.pop()
        if last is not item:
            self.waiting[at], self.demand[at] = last, self.demand[len(self.waiting)]
        return item

    @staticmethod
    def _cut(item: _Waiting, room: np.ndarray) -> tuple:
        """Take from the item's front what fits into the room."""
        length = int(min(item.tokens, room[0], max(item.loss_from - item.start, 0) + room[2]))
        loss = max(0, item.start + length - max(item.start, item.loss_from))
        piece = (item.doc_id, item.start, length, loss, item.ids)
        item.start += length
        return piece

    def _place(self) -> Iterator[list]:
        demand = self.demand[: len(self.waiting)]
        fits = (demand <= self.room).all(axis=1)
        if fits.any():
            item = self._take(int(np.argmax(np.where(fits, demand / self.capacity @ (self.room / self.capacity), -1))))
            piece = self._cut(item, self.room)
        else:  # nothing fits whole: the longest waiting example is cut to fill the sequence
            item = self._take(int(np.argmax(demand[:, 0])))
            piece = self._cut(item, self.room) if self.room[1] >= 1 else (None, 0, 0, 0, b"")
            self._wait(item)
        if piece[2]:
            self.open.append(piece)
            self.room -= (piece[2], 1, piece[3])
        if self.room[0] < 1 or self.room[1] < 1 or not piece[2]:
            yield self.open
            self.room, self.open = self.capacity.copy(), []


def _powers_of_two(pieces: list, most: int) -> Iterator[list]:
    """Cut the last, partly filled sequence into sequences whose lengths are powers of two."""
    left, pieces = sum(p[2] for p in pieces), pieces[::-1]
    while left:
        size = room = most if left >= most else 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            doc_id, start, length, loss, ids = pieces.pop()
            taken = min(length, room)
            kept_loss = max(0, loss - (length - taken))  # loss sits at the end of a piece
            if taken < length:
                # the front carries loss only where the piece's loss reaches into it
                pieces.append((doc_id, start + taken, length - taken, loss - kept_loss, ids))
            sequence.append((doc_id, start, taken, kept_loss, ids))
            room -= taken
        yield sequence
        left -= size


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    end_id: int | None = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of an example, with its place in a packed sequence.

    An example is its prompt (if there is such a column), its text and the end id; only
    tokens after the prompt bear loss. Examples are cut where that fills a sequence, and
    every token lies in exactly one piece. The last sequence of a task is cut into lengths
    that are powers of two; only sequences closed by the other limits stay shorter.

    A null text or prompt counts as empty, so an example without text is its end id alone
    (and without an end id it has no piece). Rows with equal or null ids are packed
    separately. Other columns are ignored. `ids` holds the piece's ids as little-endian
    unsigned 32-bit integers, or null without `with_ids`.
    """
    prompt = F.col(prompt_column) if prompt_column else F.lit("")
    rows = examples.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.coalesce(prompt, F.lit("")).alias("prompt"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_encoder(tokenizer_path).encode, SequencePacker(limits)
        end = b"" if end_id is None else pack_ids([end_id])
        next_id = TaskContext.get().partitionId() << 36
        schema = pa.schema([(n, pa.int64()) for n in PIECE_SCHEMA.replace(" bigint", "").split(", ")[:-1]] + [("ids", pa.binary())])

        def table(sequences: Iterator[list]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows = []
            for sequence in sequences:
                offset = 0
                for doc_id, start, length, loss, ids in sequence:
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(own), len(ids) // 4, next_id, offset, loss, own if with_ids else None))
                    offset += length
                next_id += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        def closed(batch: pa.RecordBatch) -> Iterator[list]:
            for doc_id, before, text in zip(*(batch.column(i) for i in range(3))):
                asked = encode(before.as_py())
                ids = asked + encode(text.as_py()) + end
                if ids:
                    yield from packer.add(doc_id.as_py(), ids, len(asked) // 4)

        for batch in batches:
            yield from table(closed(batch))
        yield from table(packer.finish())

    return rows.mapInArrow(pack, PIECE_SCHEMA)
