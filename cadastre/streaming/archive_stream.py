"""Archives staged continuously as they land.

Each micro-batch of landed archives is staged as the batch job does, into
one shared staged/rejects folder, with its report under its own batch
folder (rewritten if the batch is replayed). Paths already reported by an
earlier batch are skipped, so an archive seen again is never staged twice.
Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.plans.stage import REPORT_COLUMNS, stage_archives

LANDED_SCHEMA = "path string, modified timestamp_ntz, length bigint, content binary"
REPORT_SCHEMA = (
    "path string, nome_arquivo string, grupo_arquivo string, verdict string, status string, "
    "rows_written bigint, rows_invalid bigint"
)


def _report_glob(root: str) -> str:
    return f"{root}/batches/*/report"


def _stage_batch(root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(["path"])
        this_batch = f"/b{batch_id:08d}/"
        try:
            reported = spark.read.schema(REPORT_SCHEMA).json(_report_glob(root))
            seen = reported.filter(~F.col("_metadata.file_path").contains(this_batch)).select("path")
            batch = batch.join(seen, "path", "left_anti")
        except AnalysisException:
            pass  # nothing reported yet
        stage_archives(batch, f"{root}/batches/b{batch_id:08d}", label=None, staged_root=root).collect()

    return apply


def stage_archives_stream(spark: SparkSession, source: str, root: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start staging landed-archive files at `source` (a folder or glob) into `root`."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source).writeStream.foreachBatch(_stage_batch(root))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-archive report of everything the stream has staged so far."""
    return spark.read.schema(REPORT_SCHEMA).json(_report_glob(root)).select(*REPORT_COLUMNS)
