"""Finds near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent. Two sets as alike as asked for must share one of
their first shingles in that order, so documents meet only on those; length, position and a
spread of the remaining shingles rule out most of the pairs that meet, and each pair left is
compared exactly once. Equal sets are one class from the start.

Groups of near copies would meet in all their pairs. Therefore each group first compares its
members with a few of them, then those left over with some more, and only documents that are
not in one component by then are paired with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.operators.components import components
from cadastre.llm.batches import slices
from cadastre.llm.decontamination import row_key
from cadastre.llm.sieve import fetch
from cadastre.llm.word_hashes import sequence_hashes, words_of_texts

_SLICE = 1 << 18
_COUNTERS = 1 << 20
_BLOCK = 1 << 14
_SPREAD = 128  # equal parts of the hash range in which a set's shingles are counted
SET_SCHEMA = "doc_id bigint, key bigint, n int, prefix array<bigint>, spread array<smallint>"


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, and the least similarity in hundredths."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive and percent between 1 and 100")

    def prefix(self, n: int) -> int:
        """How many of the rarest shingles a set of n has to be found by."""
        return n - -(-n * self.percent // 100) + 1 if n else 0


def shingles(texts: list[str], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its word shingles.

    Words are split at ASCII whitespace, with A-Z in lower case. A text with fewer words is
    one shingle; one without words has none.
    """
    codes, bounds = words_of_texts([text.encode().lower() for text in texts])
    grams, found = sequence_hashes(codes, words), []
    for start, stop in pairwise(bounds.tolist()):
        size = min(words, stop - start)
        if size:
            found.append(np.unique(grams[start : stop - size + 1] if size == words else sequence_hashes(codes[start:stop], size)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def class_key(grams: np.ndarray) -> int | None:
    """A 64-bit hash of the whole set; null for an empty one."""
    if len(grams):
        return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)
    return None


def shingle_counters(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have a shingle, in hashed counters of fixed number.

    Every task adds up its documents, and the blocks of all tasks are summed in parallel.
    """
    import zstandard

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pack = np.zeros(_COUNTERS, np.int64), zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, "text", _SLICE):
            for grams in shingles(batch.column(0).to_pylist(), words):
                np.add.at(total, (grams % np.uint64(_COUNTERS)).astype(np.int64), 1)
        yield blocks({i: total[i * _BLOCK : (i + 1) * _BLOCK] for i in range(_COUNTERS // _BLOCK)}, pack)

    def blocks(sums: dict, pack) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([pack(s.tobytes()) for s in sums.values()])], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, unpack = {}, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(unpack(counts.as_py()), np.int64)
        if sums:
            yield blocks(sums, zstandard.ZstdCompressor(level=1).compress)

    schema = "block int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(16, "block").mapInArrow(add, schema).collect()
    total, unpack = np.zeros(_COUNTERS, np.int64), zstandard.ZstdDecompressor().decompress
    for block, counts in summed:
        total[block * _BLOCK : (block + 1) * _BLOCK] = np.frombuffer(unpack(bytes(counts)), np.int64)
    return total


def shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Each document's class key, set size, rarest shingles in order, and spread of the whole set.

    Documents without words have a null key.
    """
    counters = docs.sparkSession.sparkContext.broadcast(shingle_counters(docs, similarity.words).astype(np.uint32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            keys, sizes, prefixes, spreads = [], [], [], []
            for grams in shingles(batch.column(1).to_pylist(), similarity.words):
                order = np.lexsort((grams, counters.value[(grams % np.uint64(_COUNTERS)).astype(np.int64)]))
                keys.append(class_key(grams))
                sizes.append(len(grams))
                prefixes.append(grams[order[: similarity.prefix(len(grams))]].view(np.int64))
                spreads.append(np.bincount((grams >> np.uint64(57)).astype(np.int64), minlength=_SPREAD).clip(max=32_767).astype(np.int16))
            columns = [batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(spreads, pa.list_(pa.int16()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "n", "prefix", "spread"])

    return docs.select("doc_id", "text").mapInArrow(describe, SET_SCHEMA)


def _may_be_alike(percent: int) -> F.Column:
    """Length and position filter for a pair l, r that meets on a shingle."""
    length = F.expr(f"100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n)")
    return length & F.expr(f"least(l.n - l.pos, r.n - r.pos) >= ceil({percent} * (l.n + r.n) / {100 + percent})")


def _spread_alike(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: drop pairs whose shingle counts per part of the hash range differ too much."""
    spreads = described.select("key", "n", "spread").dropDuplicates(["key"])
    for side in "ab":
        own = spreads.select(F.col("key").alias(f"{side}_key"), F.col("n").alias(f"{side}_n"), F.col("spread").alias(f"{side}_spread"))
        pairs = pairs.join(own, pairs[f"{side}.key"] == own[f"{side}_key"])
    apart = "aggregate(zip_with(a_spread, b_spread, (x, y) -> abs(x - y)), 0, (s, x) -> s + x)"
    return pairs.where(f"{apart} <= a_n + b_n - 2 * ceil({percent} * (a_n + b_n) / {100 + percent})").select("a", "b")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike enough."""
    left, right = (sets.select(F.col("key").alias(k), F.col("grams").alias(f"{k}_grams")) for k in "ab")
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("a_grams") + F.size("b_grams")).alias("sum"))
    return both.where(f"100 * common >= {percent} * (sum - common)").select("a", "b")


def near_duplicates(
    docs: DataFrame,
    folder: str,
    similarity: Similarity = Similarity(),
    hubs: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_shingles, class_key and component_id.

    Documents of one component are connected through pairs whose shingle sets have at least
    the asked Jaccard similarity; the component's id is its smallest doc_id. `class_key` is
    equal for equal sets. A null text or one without words has no shingles and is alone; a
    null id is kept, and is its component's id only where it has no other. Rows with equal
    ids are compared by their texts like all others. Intermediate tables are written under
    `folder`, which every executor must reach. Other columns are ignored.
    """
    spark, percent = docs.sparkSession, similarity.percent

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    nobody = -(2**63)  # stands for a null id, which could not be looked up
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(nobody)).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    described = stored(shingle_sets(rows, similarity), "sets")
    members = described.select("doc_id", "key", "n")

    # Where two or more classes meet: the classes that share one of their rarest shingles.
    classes = described.where("key is not null").dropDuplicates(["key"])
    first = classes.select("key", F.posexplode("prefix").alias("pos", "gram"))
    shared = first.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").select("gram")
    facts = described.where("key is not null").groupBy("key").agg(F.min("n").alias("n"), F.min("doc_id").alias("doc_id"))
    meetings = stored(first.join(shared, "gram").join(facts, "key"), "meetings")

    def linked(met: DataFrame, name: str) -> DataFrame:
        """Compare each pair of classes that met and passes the filters once."""
        pairs = met.where((F.col("l.root") != F.col("r.root")) & _may_be_alike(percent))
        a, b = (F.struct(F.expr(f"{side}.key"), F.expr(f"{side}.doc_id")) for side in "lr")
        pairs = pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
        pairs = stored(_spread_alike(pairs, described, percent), f"pairs-{name}")
        wanted = pairs.select("a.*").unionByName(pairs.select("b.*")).distinct()
        sets = stored(_whole_sets(fetch(rows, wanted, "doc_id"), similarity.words), f"grams-{name}")
        sets = sets.dropDuplicates(["key"])
        return stored(_alike(pairs.select("a.key", "b.key").toDF("a", "b"), sets, percent), f"links-{name}")

    # Each meeting's classes are compared with a few of them, those still outside its largest
    # component with some more, and the ones outside after that with all the others.
    facts_of = F.struct("key", "n", "pos", "root", "doc_id")
    outside = placed = meetings.withColumn("root", F.col("key"))
    roots = None
    for name, parts in (("few", hubs), ("some", 8 * hubs), ("all", None)):
        others = placed
        if parts:
            part, draw = F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"), F.xxhash64("key", F.lit(parts))
            others = placed.groupBy("gram", part).agg(F.min_by(facts_of, draw).alias("hub")).select("gram", "hub.*")
        links = linked(outside.alias("l").join(others.alias("r"), "gram"), name)
        if roots is not None:
            if links.isEmpty():
                continue
            links = links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = components(links, f"{folder}/components-{name}")
        if parts:
            rooted = meetings.join(roots, meetings["key"] == roots["node"], "left")
            placed = stored(rooted.withColumn("root", F.coalesce("root", "key")).drop("node"), f"placed-{name}")
            times = placed.groupBy("gram", "root").agg(F.count("*").alias("times"))
            main = times.groupBy("gram").agg(F.max_by("root", F.struct("times", "root")).alias("main"), F.count("*").alias("roots"))
            outside = placed.join(main.where("roots > 1"), "gram").where("root != main").select(*placed.columns)

    named = members.join(roots, members["key"] == roots["node"], "left").select(
        F.expr(f"nullif(doc_id, {nobody + 1} - 1)").alias("doc_id"), "n", "key", F.coalesce("root", "key").alias("root")
    )
    smallest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    return named.join(smallest, "root", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.col("key").alias("class_key"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_each(docs: DataFrame, folder: str, similarity: Similarity = Similarity()) -> DataFrame:
    """The rows of `docs` less all but one of each component, with all their columns.

    The row with the smallest id stays, one without an id only where no other has one; of rows
    with equal ids the one with the smallest text, and of rows with equal ids and texts any one.
    Rows without words all stay, as they are near copies of nothing.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Ids may repeat or be null, so rows are grouped by a key of their own.
    keyed = docs.select(row_key(docs).alias("row_key"), "doc_id", "text")
    grouped = near_duplicates(keyed, folder, similarity, id_column="row_key").where("class_key is not null")
    rows = stored(grouped.groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("times")), "rows")
    others = rows.where("row_key != component_id").select("row_key", "component_id")
    copies = others.unionByName(others.select(F.col("component_id").alias("row_key"), "component_id").distinct())

    # The smallest id of each component, and among different rows with that id the smallest text.
    ids = stored(keyed.select("row_key", "doc_id").join(copies, "row_key"), "ids")
    same_id = ids.groupBy("component_id", "doc_id").agg(F.min("row_key").alias("row_key"), F.max("row_key").alias("last_key"))
    first = F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "row_key", "last_key")).alias("first")
    smallest = stored(same_id.groupBy("component_id").agg(first).select("component_id", "first.*"), "smallest")
    tied = smallest.where("row_key != last_key").select("component_id", F.col("doc_id").alias("smallest_id"))
    tied = ids.join(tied, "component_id").where("doc_id <=> smallest_id").select("component_id", "row_key").distinct()
    kept = smallest.where("row_key = last_key").select("component_id", "row_key")
    if not tied.isEmpty():
        texts = fetch(keyed.select("row_key", "text"), tied, "row_key")
        kept = kept.unionByName(texts.groupBy("component_id").agg(F.min_by("row_key", "text").alias("row_key")))

    removed = stored(copies.join(kept, ["component_id", "row_key"], "left_anti").select("row_key"), "removed")
    repeated = stored(rows.where("times > 1").select("row_key").join(removed, "row_key", "left_anti"), "repeated")
    gone = removed.unionByName(repeated)
    single = docs.join(gone, row_key(docs) == gone["row_key"], "left_anti")
    if repeated.isEmpty():
        return single
    once = fetch(docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("row")), repeated, "row_key").dropDuplicates(["row_key"])
    return single.union(once.select("row.*"))


def _whole_sets(docs: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            grams = shingles(batch.column(0).to_pylist(), words)
            columns = [pa.array(map(class_key, grams), pa.int64()), pa.array([g.view(np.int64) for g in grams], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "grams"])

    return docs.select("text").distinct().mapInArrow(read, "key bigint, grams array<bigint>")
