"""Document fingerprints from spot signatures.

A signature starts at a common word (an article or a form of "to be") and chains the next
content words after it. Navigation bars and tables hold few such words, so the set of a
document's signatures follows its prose and survives changes around it. Two fingerprints
are as alike as their sets' Jaccard similarity.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish: those that start a signature,
# and those that are only skipped in its chain.
ANCHORS = frozenset("a an the is was der die das ist ein eine le la les un une est el los las una es".split())
SKIPPED = ANCHORS | frozenset(
    "and or of to in on at by for with from that this it as are be not und von zu mit den dem des im auf für sich nicht "
    "et de du des que qui en dans pour par sur au ne pas y o del al se no con por para su lo".split()
)
COMPARISON_SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, n_signatures bigint"
)
_WORDS = re.compile(r"\w+")


def signatures(text: str, chain: int = 3) -> np.ndarray:
    """The sorted distinct signature hashes of a text; never empty.

    A text without a common word counts as one chain of all its words, and one without
    words as its own hash, so equal texts always have equal signatures.
    """
    content, starts = [], []
    for word in _WORDS.findall(text.lower()):
        if word in SKIPPED:
            if word in ANCHORS:
                starts.append(len(content))
        else:
            content.append(word)
    spots = {" ".join(content[at : at + chain]) for at in starts if at < len(content)}
    spots = spots or {" ".join(content) or text}
    return np.unique(np.fromiter((zlib.crc32(s.encode()) for s in spots), ">u4", len(spots)))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 where the sizes alone rule out `least`."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's signature set as `spots`, an ascending array of hashes.

    A null text counts as empty. Other columns are ignored.
    """

    @F.pandas_udf("array<bigint>")
    def spots(texts):
        return texts.map(lambda text: signatures(text).astype("int64"))

    return docs.select(F.col(id_column).alias("doc_id"), spots(F.coalesce(F.col(text_column), F.lit(""))).alias("spots"))


def _ranges(docs: DataFrame, parts: int) -> list[int]:
    """Ids that start ranges of about equal row counts, descending; the first is the largest id."""
    shares = [i / parts for i in range(1, parts + 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] or []
    top = docs.agg(F.max("doc_id")).first()[0]
    return sorted({*found, *([] if top is None else [top])}, reverse=True)


def _longs(values: list[int]) -> F.Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def _range_of(column: str, starts: list[int]) -> F.Column:
    """How many range starts are at or above the id: a look into blocks of starts, then into one block."""
    width = max(1, int(len(starts) ** 0.5))
    blocks = [starts[i : i + width] for i in range(0, len(starts), width)]
    above = lambda values: F.size(F.filter(values, lambda start: start >= F.col(column)))
    block = above(_longs([b[0] for b in blocks]))
    return (block - 1) * width + above(F.element_at(F.array(*map(_longs, blocks)), block))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints hold under a heavy edit, and how alike neighbouring documents are.

    The edited text has its last half replaced by the start of the next document in
    descending id order (after the last comes the first). The documents are dealt out once,
    in ranges of ids; the row that starts a range also goes to the range before it, which
    needs it as its last neighbour. A null text is empty, a null id is the smallest, and
    rows with equal ids are ordered by text. Other columns are ignored.
    """
    spark = docs.sparkSession
    least = -(2**63)
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(least)).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    starts = _ranges(rows.select("doc_id"), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    if not starts:
        return spark.createDataFrame([], COMPARISON_SCHEMA)
    here = F.struct(F.col("own").alias("part"), F.lit(False).alias("guest"))
    before = F.when(F.col("own") == 1, len(starts)).otherwise(F.col("own") - 1)
    there = F.struct(before.alias("part"), F.lit(True).alias("guest"))
    is_start = F.element_at(_longs(starts), F.col("own")) == F.col("doc_id")
    copies = F.when(is_start, F.array(here, there)).otherwise(F.array(here))
    dealt = (
        rows.withColumn("own", _range_of("doc_id", starts)).withColumn("copy", F.explode(copies))
        .select("doc_id", "text", "copy.part", "copy.guest")
        .repartition(len(starts), "part")
        .sortWithinPartitions("part", "guest", F.desc("doc_id"), "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split(" ")[0] for f in COMPARISON_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int64()]
        last = None  # the row that waits for its next neighbour: (part, id, text, signatures)
        for batch in batches:
            out = []
            for doc_id, text, part, guest in zip(*batch.columns):
                part, guest = part.as_py(), guest.as_py()
                if guest and (last is None or last[0] != part):
                    continue  # equal ids at a range start: only the first of them is the neighbour
                text = text.as_py()
                spots = signatures(text)
                if last and last[0] == part:
                    out.append(_compared(last, text, spots))
                last = None if guest else (part, doc_id.as_py(), text, spots)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    compared = dealt.mapInArrow(compare, COMPARISON_SCHEMA)
    return compared.withColumn("doc_id", F.when(F.col("doc_id") != least, F.col("doc_id")))


def _compared(row: tuple, next_text: str, next_spots: np.ndarray) -> tuple:
    _, doc_id, text, spots = row
    half = len(text) // 2
    edited = text[: len(text) - half] + next_text[:half]
    new = signatures(edited)
    hexed = lambda values: values.tobytes().hex()
    return (
        doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), hexed(spots), hexed(new),
        likeness(spots, new), likeness(spots, next_spots), len(spots),
    )
