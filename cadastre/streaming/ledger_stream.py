"""Run ledger kept current from run events read as a stream.

Each micro-batch is first appended to an event table under the state
folder (one folder per batch id, rewritten if the batch is replayed, so no
event is applied twice), then the runs of the snapshot dates it touches are
folded again from all stored events and their partitions of the state table
are replaced. A forced start changes other runs of its date only, so a
date is the unit of recomputation. Progress lives in the checkpoint folder;
a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators.ledger import RUN_LEDGER_COLUMNS, run_ledger
from cadastre.plans.store import RUN_EVENT_SCHEMA

STATE_SCHEMA = (
    "id_execucao bigint, status string, data_inicio_execucao timestamp_ntz, data_fim_execucao timestamp_ntz, "
    "total_arquivos int, arquivos_processados int, arquivos_falha int, total_registros bigint, "
    "duracao_segundos int, erro_mensagem string, snapshot_date date"
)


def _apply_batch(state_dir: str):
    events_dir = f"{state_dir}/events"
    ledger_dir = f"{state_dir}/ledger"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{events_dir}/batch={batch_id}")
        events = spark.read.schema(RUN_EVENT_SCHEMA + ", batch bigint").parquet(events_dir).drop("batch")
        events = events.dropDuplicates(["event_id"])
        touched_runs = batch.select("id_execucao").distinct()
        starts = events.filter(F.col("kind") == "start").select("id_execucao", F.col("snapshot_date").alias("_d"))
        touched_dates = (
            starts.join(touched_runs, "id_execucao", "left_semi").select(F.col("_d").alias("_t")).distinct()
        )
        # A run whose start named no date is its own NULL group, so match dates null-safely.
        runs_of_dates = starts.join(
            touched_dates, starts["_d"].eqNullSafe(touched_dates["_t"]), "left_semi"
        ).select("id_execucao")
        affected = events.join(runs_of_dates, "id_execucao", "left_semi")
        state = run_ledger(affected)
        if state.limit(1).count() == 0:
            return
        (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(ledger_dir))

    return apply


def run_ledger_stream(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over Parquet event files at `source` (a folder or glob).

    Returns the started StreamingQuery; with `available_now` it stops once
    everything present has been consumed.
    """
    reader = spark.readStream.schema(RUN_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source).writeStream.foreachBatch(_apply_batch(state_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_run_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current run ledger kept by the stream."""
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/ledger").select(*RUN_LEDGER_COLUMNS)
