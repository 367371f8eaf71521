"""Removes long word sequences that occurred before, anywhere in the documents.

Windows of words are the edges of a De Bruijn graph, and each text is a walk through it.
Successive edges that have the same rarest-looking word group, the anchor, form one path, so
equal edges always lie on paths with the same anchor. Where all paths of an anchor are equal,
the graph does not branch and the path is compared as a whole; joins find the anchors with
different paths, and only those are taken apart into their edges.

Every path and edge is kept at its first place in the documents. What a text holds at any
other place is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.llm.batches import slices
from cadastre.llm.word_hashes import sequence_hashes, words_of_texts
from cadastre.operators.joins import fits_broadcast

_SLICE = 1 << 20
PATH_SCHEMA = "anchor bigint, path bigint, at bigint, key bigint, start int, n int"
EDGE_SCHEMA = "edge bigint, at bigint, key bigint, start int"


@dataclass(frozen=True)
class Repeats:
    """Words of a window that must recur to be removed, and words of an anchor within it."""

    window: int = 20
    anchor: int = 8

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise ValueError("an anchor has at least one word and lies within the window")


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each `width` successive values is; of equal ones the first."""
    count, best, done = max(0, len(values) - width + 1), np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = best[:-step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        done += step
    return best[:count]


def _paths(texts: list[bytes], repeats: Repeats) -> tuple[np.ndarray, ...]:
    """Anchor, hash, text number, first word and number of edges of each path."""
    words, bounds = words_of_texts(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    edges = sequence_hashes(words, repeats.window)
    anchors = sequence_hashes(words, repeats.anchor)
    place = _first_least(anchors, repeats.window - repeats.anchor + 1)
    inside = owner[: len(edges)] == owner[repeats.window - 1 :][: len(edges)]
    begins = inside & np.concatenate([[True], (place[1:] != place[:-1]) | ~inside[:-1]])[: len(edges)]
    start = np.flatnonzero(begins)
    n = np.add.reduceat(inside, start, dtype=np.int64) if len(start) else np.zeros(0, np.int64)
    # The first and the last edge overlap, so together they hold all words of the path.
    path = sequence_hashes(np.stack([edges[start], edges[start + n - 1], n.astype(np.uint64)], 1).reshape(-1), 3)[::3]
    return anchors[place[start]], path, owner[start], start - bounds[owner[start]], n


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _texts(rows: pa.RecordBatch) -> list[bytes]:
    return rows.column("text").cast(pa.binary()).to_pylist()


def find_paths(rows: DataFrame, repeats: Repeats) -> DataFrame:
    """The paths of rows (at, key, text), each once, with the first place where it occurs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE):
            anchor, path, owner, start, n = _paths(_texts(part), repeats)
            places = [part.column(c).take(pa.array(owner)) for c in ("at", "key")]
            ends = [pa.array(values.astype(np.int32)) for values in (start, n)]
            yield pa.RecordBatch.from_arrays([_signed(anchor), _signed(path), *places, *ends], names=["anchor", "path", "at", "key", "start", "n"])

    first = F.min(F.struct("at", "key", "start", "n")).alias("first")
    return rows.mapInArrow(cut, PATH_SCHEMA).groupBy("anchor", "path").agg(first).select("anchor", "first.*")


def find_edges(rows: DataFrame, repeats: Repeats) -> DataFrame:
    """The edges on the paths listed in `paths` of each row, each once, with its first place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE):
            words, bounds = words_of_texts(_texts(part))
            edges, paths = sequence_hashes(words, repeats.window), part.column("paths")
            owner = np.repeat(np.arange(len(paths)), paths.value_lengths().to_numpy(zero_copy_only=False))
            start, n = (paths.flatten().field(i).to_numpy() for i in range(2))
            owner, start = np.repeat(owner, n), np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            places = [part.column(c).take(pa.array(owner)) for c in ("at", "key")]
            yield pa.RecordBatch.from_arrays(
                [_signed(edges[bounds[owner] + start]), *places, pa.array(start.astype(np.int32))], names=["edge", "at", "key", "start"]
            )

    first = F.min(F.struct("at", "key", "start")).alias("first")
    return rows.mapInArrow(cut, EDGE_SCHEMA).groupBy("edge").agg(first).select("first.*")


def _repeated_words(count: int, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Which of a text's words lie in a window that none of the runs of first edges covers."""
    steps = np.zeros(count + 1, np.int64)
    if count >= window:
        steps[starts] += 1
        steps[starts + lengths] -= 1
        repeated = np.flatnonzero(np.cumsum(steps)[: count - window + 1] == 0)
        steps[:] = 0
        steps[repeated] += 1
        steps[repeated + window] -= 1
    return np.cumsum(steps)[:count] > 0


def remove_repeats(docs: DataFrame, folder: str, repeats: Repeats = Repeats()) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text.

    Removed is every word in a window that also starts earlier: in a document with a smaller
    doc_id, or further up in the same one. All windows are judged on the texts as given. The
    kept words are joined by single spaces. A null text has no words. Rows without an id come
    last; of rows with equal ids the order is arbitrary but fixed, and rows that are equal in
    id and text count as one document and get the same result. Other columns are ignored.
    Intermediate tables are written under `folder`, which every executor must reach.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce("text", F.lit(""))
    at = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    # Texts tell rows with equal ids apart; a constant in their place is nothing to move around.
    unique = docs.groupBy(at.alias("at")).agg(F.count("*").alias("times")).where("times > 1").isEmpty()
    key = F.lit(0).cast("bigint") if unique else F.xxhash64(text)
    rows = docs.select("doc_id", at.alias("at"), key.alias("key"), text.alias("text"))

    paths = stored(find_paths(rows.select("at", "key", "text"), repeats), "paths")
    branching = stored(paths.groupBy("anchor").agg(F.count("*").alias("ways")).where("ways > 1").select("anchor"), "branching")
    if fits_broadcast(branching):
        branching = F.broadcast(branching)
    opened = paths.join(branching, "anchor").groupBy("at", "key").agg(F.collect_list(F.struct("start", "n")).alias("paths"))
    edges = find_edges(rows.select("at", "key", "text").join(opened, ["at", "key"]), repeats)
    whole = paths.join(branching, "anchor", "left_anti").select("at", "key", "start", "n")
    firsts = whole.unionByName(edges.withColumn("n", F.lit(1)))
    runs = firsts.groupBy("at", "key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE):
            counts, kept = [], []
            for text, runs in zip(_texts(part), part.column("runs")):
                words = text.split()
                firsts = [runs.values.field(i).to_numpy() for i in range(2)] if runs.is_valid else [np.zeros(0, np.int64)] * 2
                removed = _repeated_words(len(words), *firsts, repeats.window)
                counts.append((len(words), int(removed.sum())))
                kept.append(b" ".join(compress(words, ~removed)).decode())
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text string"
    return rows.join(runs, ["at", "key"], "left").select("doc_id", "text", "runs").mapInArrow(keep, schema)
