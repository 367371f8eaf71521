"""Finds runs that died without a final status, from run and file events read as streams.

Such a run keeps its snapshot busy for ever. Beside the run ledger's own stream, a second one
notes the latest event of each run: every micro-batch writes one row per run it holds to a
folder of its own, rewritten if the batch is replayed. The latest of them counts, so late events,
batch sizes and restarts don't matter. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.streaming.ledger_stream import read_run_state, run_ledger_stream

ACTIVITY_SCHEMA = "id_execucao bigint, event_time timestamp_ntz"
SECONDS_PER_HOUR = 3600


def _latest_events(events: DataFrame) -> DataFrame:
    return events.groupBy("id_execucao").agg(F.max("event_time").alias("event_time"))


def watch_runs(spark: SparkSession, run_events: str, file_events: str, state_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start both streams over Parquet event files (folders or globs); returns the two queries.

    With `available_now` they stop once everything present has been consumed.
    """
    def note(batch: DataFrame, batch_id: int) -> None:
        _latest_events(batch).write.mode("overwrite").parquet(f"{state_dir}/activity/batch={batch_id}")

    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(run_events).unionByName(reader.parquet(file_events)).writeStream.foreachBatch(note)
        .option("checkpointLocation", f"{checkpoint_dir}/activity")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    ledger = run_ledger_stream(spark, run_events, state_dir, f"{checkpoint_dir}/ledger", max_files_per_trigger, available_now)
    return ledger, writer.start()


def stalled_runs(spark: SparkSession, state_dir: str, hours: int = 6) -> DataFrame:
    """Running runs whose latest event lies more than `hours` before the latest event of all.

    One row per run: id_execucao, snapshot_date, ultima_atividade and horas_parada, the whole
    hours since then. Events of unknown runs only move the clock.
    """
    latest = _latest_events(spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{state_dir}/activity/batch=*"))
    clock = latest.agg(F.max("event_time").alias("clock"))  # one row
    idle = F.timestamp_diff("SECOND", F.col("event_time"), F.col("clock"))
    late = F.col("clock") > F.col("event_time") + F.make_dt_interval(hours=F.lit(hours))
    running = read_run_state(spark, state_dir).where("status = 'EM_EXECUCAO'").select("id_execucao", "snapshot_date")
    return running.join(latest, "id_execucao").join(F.broadcast(clock), late).select(
        "id_execucao", "snapshot_date", F.col("event_time").alias("ultima_atividade"),
        F.floor(idle / SECONDS_PER_HOUR).cast("bigint").alias("horas_parada"),
    )
