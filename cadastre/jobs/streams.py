"""Jobs that run the streams over the given tables until they are consumed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadastre.jobs.ledger import RUN_LEDGER_SQL
from cadastre.session import new_work_dir
from cadastre.streaming.archive_stream import read_stage_report, stage_archives_stream
from cadastre.streaming.ledger_stream import read_run_state, run_ledger_stream
from cadastre.streaming.stalled_runs import stalled_runs, watch_runs


def run_ledger_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the run events table into a kept-current run ledger."""
    root = new_work_dir(spark, "run-ledger-stream")
    source = os.path.join(tables_dir, "run_events*.parquet")
    run_ledger_stream(spark, source, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return read_run_state(spark, f"{root}/state")


def stage_archives_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed archives table through staging; the per-archive report."""
    root = new_work_dir(spark, "stage-stream")
    source = os.path.join(tables_dir, "landed_archives*.parquet")
    stage_archives_stream(spark, source, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_stage_report(spark, f"{root}/out")


def stalled_runs_job(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Stream run and file events; the running runs without an event for more than `hours`."""
    root = new_work_dir(spark, "stalled-runs")
    sources = [os.path.join(tables_dir, f"{name}*.parquet") for name in ("run_events", "file_events")]
    for query in watch_runs(spark, *sources, f"{root}/state", f"{root}/checkpoint"):
        query.awaitTermination()
    return stalled_runs(spark, f"{root}/state", hours)


STALLED_RUNS_SQL = f"""
WITH activity AS (
    SELECT id_execucao, max(event_time) AS last
    FROM (SELECT id_execucao, event_time FROM run_events UNION ALL SELECT id_execucao, event_time FROM file_events)
    GROUP BY id_execucao
), clock AS (SELECT max(last) AS now FROM activity)
SELECT r.id_execucao, r.snapshot_date, a.last AS ultima_atividade,
       CAST(floor(date_sub('second', a.last, c.now) / 3600) AS BIGINT) AS horas_parada
FROM ({RUN_LEDGER_SQL}) AS r JOIN activity AS a USING (id_execucao), clock AS c
WHERE r.status = 'EM_EXECUCAO' AND c.now > a.last + INTERVAL 6 HOUR
"""
