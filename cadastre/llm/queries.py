"""The text-preparation jobs over whole tables, each a function of (spark, tables_dir).

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import (
    decontamination, fill_middle, importance, packing, repeated_spans, shingle_join, spot_signatures, token_alignment, token_counts,
    token_files, toxicity, url_rules, warc,
)
from cadastre.session import new_work_dir
from cadastre.tables import read_table

SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    limits = packing.Limits(examples=4096)  # as many as there are tokens, so that short documents fill a sequence
    return packing.pack_examples(docs, tokenizer_file("word_bpe_49k.json"), limits, with_ids=False).drop("ids")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to plane files and list the documents found in them."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "token-files")
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(files, with_ids=False).drop("ids")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 512 tokens."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot-signature fingerprints of the documents, of their edited texts, and their likeness."""
    return spot_signatures.compare_with_edits(read_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's importance weight against labelled good text, and whether it is drawn."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return importance.resample(docs, labels, new_work_dir(spark, "importance"))[0]


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to web archives and list the records read back from them."""
    folder = new_work_dir(spark, "warc")
    files = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.page_records(warc.read_archives(files, with_payload=False))


def held_out() -> F.Column:
    """The quarter of the documents whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a grammar learned without the held-out labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()), new_work_dir(spark, "toxicity"))
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which site rule decides on each page's URL, and its verdict."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by at least 85 % equal shingles of four words."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "near-duplicates")
    return shingle_join.near_duplicates(docs, folder, shingle_join.Similarity(words=4, percent=85)).drop("class_key")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark, new_work_dir(spark, "leaks")).drop("row_key")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the rest."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "repeats")
    kept = repeated_spans.remove_repeats(docs, folder)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each document."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "alignment")
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_alignments(aligned.withColumn("groups_sha256", digest).drop("groups"), folder)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def fill_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example, with digests of it and of the restored text."""
    made = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    back = fill_middle.restored(F.col("form"), F.col("output"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )
