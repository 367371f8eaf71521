"""Headerless Latin-1 ';' registry files, read with a group's fixed layout.

Fields are double-quoted with doubled quotes inside; only an empty field is
NULL.  A record with fewer fields than the layout is padded with NULLs; one
with more fields is rejected ('long_row').  The field count is taken from
the record text with its quoted spans removed, so quoted ';' do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators.joins import join_small
from cadastre.specs import SPEC_BY_GROUP, TableSpec

CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_QUOTED_SPAN = r'"(?:[^"]|"")*"'


def layout_of(group: str) -> TableSpec:
    """The layout of a group; an unknown group is an error."""
    try:
        return SPEC_BY_GROUP[group]
    except KeyError:
        raise ValueError(f"unknown registry group: {group!r}") from None


def field_count(record: Column | str) -> Column:
    """Number of ';'-separated fields, ignoring separators inside quotes."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.size(F.split(F.regexp_replace(rec, _QUOTED_SPAN, ""), ";", -1))


def parse_record(record: Column | str, spec: TableSpec) -> Column:
    """Struct of the layout's fields parsed from one record's text."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.from_csv(rec, spec.raw_schema().simpleString(), CSV_OPTIONS)


def parse_records(records: DataFrame, spec: TableSpec, record_col: str = "record") -> DataFrame:
    """Records with their field count, a long-row flag and the parsed fields."""
    width = len(spec.raw_columns)
    parsed = records.withColumn("n_fields", field_count(record_col))
    parsed = parsed.withColumn("_long", F.col("n_fields") > width)
    parsed = parsed.withColumn("_f", F.when(~F.col("_long"), parse_record(record_col, spec)))
    return parsed.select(
        *[c for c in records.columns if c != record_col], "n_fields",
        F.when(F.col("_long"), F.lit("long_row")).alias("reject_reason"),
        *[F.col(f"_f.{c}").alias(c) for c in spec.raw_columns],
    )


def scan_registry_csv(spark: SparkSession, paths: str | list[str], group: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read registry files laid out as `group`: (rows, rejects).

    Files sit in one folder per snapshot; the folder name becomes `snapshot`,
    the file name `source_file` and the record ordinal within the file
    `row_no`. Quoted newlines need `multiLine`, which reads each file whole
    and in order within one task, so the ids given right at the scan are
    consecutive within a file; the ordinal is the id minus the file's first
    id. The first ids come from a small per-file aggregate (map-side
    partial), not from a window that would pull a whole file into one task.
    """
    spec = layout_of(group)
    schema = spec.raw_schema().add("_corrupt_record", "string")
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, encoding="ISO-8859-1", multiLine="true", header="false",
                 columnNameOfCorruptRecord="_corrupt_record", ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false")
        .csv(paths)
        .withColumn("_path", F.col("_metadata.file_path"))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    df.write.parquet(folder)
    df = spark.read.parquet(folder)
    firsts = df.groupBy("_path").agg(F.min("_seq").alias("_first"))
    df = join_small(df, firsts, on="_path", how="inner")
    width = len(spec.raw_columns)
    df = df.select(
        F.element_at(F.split("_path", "/"), -2).alias("snapshot"),
        F.element_at(F.split("_path", "/"), -1).alias("source_file"),
        (F.col("_seq") - F.col("_first") + 1).alias("row_no"),
        *spec.raw_columns,
        F.when(F.col("_corrupt_record").isNotNull(), field_count("_corrupt_record")).alias("_n"),
        "_corrupt_record",
    )
    long_row = F.coalesce(F.col("_n") > width, F.lit(False))
    rows = df.filter(~long_row).select(
        "snapshot", "source_file", "row_no",
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in spec.raw_columns],
    )
    rejects = df.filter(long_row).select(
        "snapshot", "source_file", "row_no", F.col("_corrupt_record").alias("record"),
        F.lit("long_row").alias("reject_reason"),
    )
    return rows, rejects
