"""Quality by importance resampling: documents are drawn in proportion to how much likelier
they are under a model of good text than under a model of all text.

Both models are bags of hashed words and word pairs. The sum of a document's log ratios is
its importance weight; adding Gumbel noise to the weights and taking the k largest draws k
documents without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKENS = re.compile(r"\w+|[^\w\s]+")
_REPEATED = np.uint64(1)  # stands for every pair of equal words


def bucket_ids(text: str, buckets: int) -> np.ndarray:
    """Buckets of the text's words and word pairs."""
    words = _TOKENS.findall(text.lower())
    one = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    two = one[1:] * np.uint64(0x9E3779B97F4A7C15) + one[:-1] >> np.uint64(20)
    two[one[1:] == one[:-1]] = _REPEATED
    return (np.concatenate([one, two]) % np.uint64(buckets)).astype(np.int64)


def _marked(docs: DataFrame, labels: DataFrame, max_labels: int) -> tuple[DataFrame, DataFrame]:
    """Documents with column `role`: 1 for examples of good text, else 0; and the labels kept for the cut.

    The labelled rows are a sample of at most `max_labels` by hash, small enough to broadcast.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    order = F.xxhash64("doc_id", F.lit(7))
    sample = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(order, "doc_id").limit(max_labels)
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    good = sample.where("quality = 1 and fold = 0").select("doc_id", F.lit(1).alias("role"))
    marked = docs.join(F.broadcast(good), "doc_id", "left").withColumn("role", F.coalesce("role", F.lit(0)))
    return marked, sample.where("fold = 1")


def bucket_counts(marked: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket counts over all documents and over the examples of good text.

    Each task adds up its own documents, so the shuffle carries at most one row per task and
    block of buckets, and the driver gets `buckets` numbers for each model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, role in zip(batch.column(0), batch.column(1).to_pylist()):
                ids = bucket_ids(text.as_py(), buckets)
                np.add.at(total[0], ids, 1)
                if role:
                    np.add.at(total[1], ids, 1)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0][used], total[1][used])], names=["bucket", "n", "good"])

    counted = marked.select("text", "role").mapInArrow(count, "bucket bigint, n bigint, good bigint")
    summed = counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toPandas()
    total = np.zeros((2, buckets))
    total[0, summed["bucket"]], total[1, summed["bucket"]] = summed["n"], summed["good"]
    return total[0], total[1]


def log_ratios(everything: np.ndarray, good: np.ndarray, prior: float = 4.0) -> np.ndarray:
    """Log of how much likelier each bucket is in good text; few observations pull it to 0."""
    expected = everything * (good.sum() / max(everything.sum(), 1))
    return np.log((good + prior) / (expected + prior))


def _scored(docs: DataFrame, log_ratio: np.ndarray, seed: int, id_column: str, text_column: str) -> DataFrame:
    """The documents with `log_weight` and, with Gumbel noise drawn from id, text and seed, `draw_key`."""
    table = docs.sparkSession.sparkContext.broadcast(log_ratio.astype(np.float32))

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:  # one text at a time, so memory doesn't follow the batch
        return pa.array([float(table.value[bucket_ids(text.as_py(), len(table.value))].sum(dtype=float)) for text in texts], pa.float64())

    text = F.coalesce(F.col(text_column), F.lit(""))
    uniform = (F.pmod(F.xxhash64(F.col(id_column).cast("bigint"), text, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.withColumn("log_weight", weight(text)).withColumn("draw_key", F.col("log_weight") - F.log(-F.log(uniform)))


def best_cut(weights: np.ndarray, quality: np.ndarray) -> float:
    """The weight that parts labelled good from bad documents with the best balanced accuracy.

    Of equally good cuts the middle of the gap is taken. Without both labels nothing is cut off.
    """
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], quality[order] == 1
    if not len(weights) or good.all() or not good.any():
        return -np.inf
    below = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum() - np.concatenate([[0], np.cumsum(good)]) / good.sum()
    at = int(np.argmax(below))
    return float((weights[max(at - 1, 0)] + weights[min(at, len(weights) - 1)]) / 2)


def largest_k_from(scores: DataFrame, column: str, k: int, ways: int = 64) -> float:
    """The k-th largest value of a column, found by counting rows above `ways` candidates at a time."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    if k < 1 or low is None:
        return np.inf
    while True:
        steps = sorted({*np.linspace(low, high, ways).tolist()})
        counts = scores.agg(*[F.count_if(F.col(column) >= s).alias(f"c{i}") for i, s in enumerate(steps)]).first()
        at = max(i for i, n in enumerate(counts) if n >= k or i == 0)
        if counts[at] == k or at + 1 == len(steps) or len(steps) < 3 or (steps[at], steps[at + 1]) == (low, high):
            return steps[at]
        low, high = steps[at], steps[at + 1]


def resample(
    docs: DataFrame,
    labels: DataFrame,
    folder: str,
    buckets: int = 1 << 17,
    max_labels: int = 20_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, np.ndarray, float]:
    """Each document's importance weight, its noisy key and whether it is among the k drawn;
    and the log ratios and the least key drawn, with which `keep_good` judges documents.

    The model of all text counts every document. At most `max_labels` labelled rows are used:
    half of the good ones are the model of good text, and the other half of the labels sets
    the weight that parts good from bad; k is the number of documents above it. The noise
    depends on id, text and seed only, so a repeated run draws the same documents, and equal
    rows are drawn together. Null text is empty and weighs 0; a null id is scored like any
    other. Without labels of both kinds everything is kept. Scores are written under
    `folder`, which every executor must reach. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    marked, held = _marked(rows, labels, max_labels)
    ratio = log_ratios(*bucket_counts(marked, buckets))
    _scored(rows, ratio, seed, "doc_id", "text").drop("text").write.parquet(f"{folder}/weights")
    scores = rows.sparkSession.read.parquet(f"{folder}/weights")
    pairs = scores.join(F.broadcast(held), "doc_id").select("log_weight", "quality").toPandas()
    cut = best_cut(pairs["log_weight"].to_numpy(float), pairs["quality"].to_numpy())
    least = -np.inf
    if cut > -np.inf:
        least = largest_k_from(scores, "draw_key", scores.where(F.col("log_weight") >= cut).count())
    return scores.withColumn("keep", F.col("draw_key") >= float(least)), ratio, least


def keep_good(docs: DataFrame, labels: DataFrame, folder: str, seed: int = 0, **options) -> DataFrame:
    """The rows of `docs` that `resample` draws, with all their columns.

    Documents are weighed again instead of joined with their scores, so no text is shuffled.
    """
    _, ratio, least = resample(docs, labels, folder, seed=seed, **options)
    names = options.get("id_column", "doc_id"), options.get("text_column", "text")
    key = docs.select(F.struct("*").alias("row"), F.col(names[0]).alias("doc_id"), F.col(names[1]).alias("text"))
    return _scored(key, ratio, seed, "doc_id", "text").where(F.col("draw_key") >= float(least)).select("row.*")
