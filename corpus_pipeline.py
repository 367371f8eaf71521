"""Prepares the documents for training: good, clean, distinct, free of benchmark items, packed.

Each stage takes the documents that the one before it kept, and all but the last return
them with their columns unchanged. `run` writes each stage's result and goes on from there,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import decontamination, importance, packing, shingle_join, toxicity
from cadastre.llm.queries import held_out, tokenizer_file
from cadastre.session import new_work_dir
from cadastre.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their importance for good text."""
    return importance.keep_good(docs, read_table(spark, sf_dir, "labels"), new_work_dir(spark, "importance"))


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not mark."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = toxicity.fit_toxicity(docs, labels, new_work_dir(spark, "toxicity"))
    marked = toxicity.toxicity_scores(docs.select(F.struct("*").alias("row"), "text"), model)
    return marked.where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.keep_one_each(docs, new_work_dir(spark, "near-duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"), new_work_dir(spark, "leaks"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return packing.pack_examples(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
