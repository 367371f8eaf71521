"""Finds benchmark items inside documents, with DataFrame functions only.

A place that is alike enough shares all but a few of the item's shingles, so it shares one of
any few more. The rarest ones of each item are looked for. Where a document has one, a window
as long as the item is laid over it so that the shared shingle lies in the same place.
Windows and items get SimHash fingerprints of their words. Of the four blocks of two
fingerprints within the radius, one differs in at most a quarter of the radius, so a join on
the blocks and all their variants with so few bits changed finds every such pair, and the
weighted similarity of all shingles decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.llm.sieve import fetch
from cadastre.operators.joins import fits_broadcast

BITS = 64
_LANE = 32  # bits of a counter; two counters share a long
_BLOCK = 16  # bits of a fingerprint that are joined on

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
_UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; a null text has none.

    In scripts without spaces each character is a word.
    """
    ends = rf"[^\p{{L}}\p{{N}}]+|(?<={_UNSPACED})|(?={_UNSPACED})"
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), ends), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """The hash of the words from each position on; the last ones cover fewer words.

    `words` has to be a column of its own: as an expression it would run for every word.
    """
    return F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(words, at + i) for i in range(1, size))))


def full_shingles(words: Column, size: int) -> Column:
    """The hashes of all shingles of `size` words; fewer words are one shingle."""
    return F.slice(shingle_hashes(words, size), F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))


def simhash(windows: DataFrame, keys: list[str], words: str) -> DataFrame:
    """`keys` with the fingerprint of the words: each bit is what most of the word hashes have there.

    Two counters are added up in one number, each wide enough for the longest array.
    """
    mask = F.lit(sum(1 << _LANE * i for i in range(BITS // _LANE)))
    hashed = windows.select(*keys, F.explode(words).alias("word")).withColumn("hash", F.xxhash64("word"))
    sums = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(mask)).alias(f"s{i}") for i in range(_LANE)]
    counted = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *sums)
    fingerprint = F.lit(0).cast("bigint")
    for i in range(_LANE):
        for lane in range(BITS // _LANE):
            ones = F.shiftrightunsigned(f"s{i}", _LANE * lane).bitwiseAND(F.lit((1 << _LANE) - 1))
            bit = F.shiftleft(F.lit(1).cast("bigint"), i + _LANE * lane)
            fingerprint = fingerprint.bitwiseOR(F.when(2 * ones > F.col("n"), bit).otherwise(F.lit(0).cast("bigint")))
    return counted.select(*keys, fingerprint.alias("fingerprint"))


def _blocks(flips: int) -> Column:
    """The fingerprint's blocks as (number, bits), each also with up to `flips` bits changed."""
    changes = F.lit([change for change in range(1 << _BLOCK) if change.bit_count() <= flips])

    def variants(number: int) -> Column:
        bits = F.shiftrightunsigned("fingerprint", number * _BLOCK).bitwiseAND(F.lit((1 << _BLOCK) - 1)).cast("int")
        return F.transform(changes, lambda change: F.struct(F.lit(number).alias("number"), bits.bitwiseXOR(change).alias("bits")))

    return F.explode(F.concat(*map(variants, range(BITS // _BLOCK))))


def _least_shared(size: Column, shingle: int, least: float, edited_from: int) -> Column:
    """How many shingles an item of `size` words must share with a window of as many words."""
    count = F.greatest(size - shingle + 1, F.lit(1))
    alike = F.ceil(2 * least / (1 + least) * count - 1e-9)
    return F.when(size >= edited_from, F.least(alike, count - shingle)).otherwise(alike)


def _rarest_shingles(items: DataFrame, shingle: int, least: float, edited_from: int) -> DataFrame:
    """(size, at, gram): so many shingles of each item that every window alike enough has one of them."""
    grams = items.select("item", "size", F.posexplode(full_shingles(F.col("words"), shingle)).alias("at", "gram"))
    held = grams.groupBy("gram").agg(F.count_distinct("item").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("items", "gram", "at"))
    missing = F.greatest(F.col("size") - shingle + 1, F.lit(1)) - _least_shared(F.col("size"), shingle, least, edited_from)
    return grams.join(held, "gram").withColumn("rank", rank).where(F.col("rank") <= missing + 1).select("size", "at", "gram").distinct()


def row_key(docs: DataFrame) -> Column:
    """Equal for equal rows only, so that rows with equal or null ids are told apart."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, folder: str, shingle: int = 5, radius: int = 15, least: float = 0.8, edited_from: int = 15
) -> DataFrame:
    """Places where a document holds a benchmark item: row_key, doc_id, item_id, start (in words), similarity.

    The similarity is the weighted Jaccard similarity of the shingles, each weighing as much
    as it occurs. It has to be `least`; for items of `edited_from` words or more, what one changed,
    added or missing word leaves is enough as well. Every document is searched for every item
    that has words. An item of fewer than `shingle` words is one shingle, so it is found wherever
    just these words stand in a row, be it by chance. Null texts are empty. Rows with equal ids
    but different texts are told apart by `row_key`; equal rows share their result, as do
    repeated benchmark rows.
    Intermediate tables go under `folder`, which every executor must reach. Other columns
    are ignored.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        # Read back, a table's true size is known, so only small ones are broadcast.
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    items = items.withColumn("size", F.size("words")).where("size > 0")
    items = stored(items.withColumn("item", F.xxhash64("item_id", "words")), "items")
    grams = stored(_rarest_shingles(items, shingle, least, edited_from).coalesce(1), "item_shingles")

    keyed = docs.select(row_key(docs).alias("row_key"), "doc_id", "text")
    split = keyed.select("row_key", words_of(F.col("text")).alias("words"))
    short = [size for size, in items.where(F.col("size") < shingle).select("size").distinct().collect()]
    found = split.select("row_key", F.posexplode(shingle_hashes(F.col("words"), shingle)).alias("place", "gram"))
    for size in short:
        found = found.unionByName(split.select("row_key", F.posexplode(shingle_hashes(F.col("words"), size)).alias("place", "gram")))
    start = F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start")
    windows = stored(found.join(grams, "gram").select("row_key", start, "size").distinct(), "windows")

    hit = windows.groupBy("row_key").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    texts = fetch(keyed, hit, "row_key").dropDuplicates(["row_key"]).withColumn("all_words", words_of(F.col("text")))
    cut = texts.select("row_key", "doc_id", "all_words", F.explode("windows").alias("w"))
    cut = stored(cut.select("row_key", "doc_id", "w.*", F.slice("all_words", F.col("w.start") + 1, F.col("w.size")).alias("words")), "window_words")

    window_prints = simhash(cut, ["row_key", "start", "size"], "words")
    item_prints = simhash(items, ["item", "size"], "words")
    flips = radius // (BITS // _BLOCK)  # shared between the sides, so that neither lists all variants
    left = window_prints.select("*", _blocks(flips // 2).alias("block")).select("*", "block.*").drop("block")
    right = item_prints.select("item", "size", F.col("fingerprint").alias("item_fingerprint"), _blocks(flips - flips // 2).alias("block"))
    right = stored(right.select("*", "block.*").drop("block"), "item_blocks")
    # Variants are many more than Spark expects, so it must not choose a side to broadcast by itself.
    right = F.broadcast(right) if fits_broadcast(right) else right.hint("merge")
    near = left.join(right, ["size", "number", "bits"])
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius)
    near = near.select("row_key", "start", "size", "item").distinct()

    pair = ["row_key", "start", "item"]
    ours = near.join(cut, ["row_key", "start", "size"]).select(*pair, F.explode(full_shingles(F.col("words"), shingle)).alias("gram"), F.lit(1).alias("mine"), F.lit(0).alias("its"))
    theirs = near.join(items, ["item", "size"]).select(*pair, F.explode(full_shingles(F.col("words"), shingle)).alias("gram"), F.lit(0).alias("mine"), F.lit(1).alias("its"))
    weights = ours.unionByName(theirs).groupBy(*pair, "gram").agg(F.sum("mine").alias("mine"), F.sum("its").alias("its"))
    similarity = F.sum(F.least("mine", "its")) / F.sum(F.greatest("mine", "its"))
    count = F.col("size") - shingle + 1
    edited = (F.col("size") >= edited_from) & (F.col("similarity") >= (count - shingle) / (count + shingle))
    alike = weights.groupBy(*pair).agg(similarity.alias("similarity")).join(items.select("item", "item_id", "size"), "item")
    named = alike.where((F.col("similarity") >= least) | edited)
    named = named.join(cut.select("row_key", "doc_id").distinct(), "row_key")
    return named.select("row_key", "doc_id", "item_id", "start", "similarity")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, folder: str, **options) -> DataFrame:
    """The rows of `docs` in which no benchmark item was found, with all their columns."""
    find_leaks(docs, benchmark, folder, **options).select("row_key").distinct().write.parquet(f"{folder}/leaked")
    leaked = docs.sparkSession.read.parquet(f"{folder}/leaked")
    return docs.join(leaked, row_key(docs) == leaked["row_key"], "left_anti")
