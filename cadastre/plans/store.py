"""Where curated tables, quarantine and ledger events of a load live.

Parquet has no in-place MERGE, and a job must not overwrite its own input,
so every merge writes the next version of a table to a new folder. A row in
`commits` makes that version the current one; a write that broke off has no
such row and is never read. Rejected rows and ledger events are append-only.
The root is a folder that driver and executors share. Opening a store on the
same root again, in any process, finds its tables and its ledger. Old
versions are kept for whoever still reads them; removing them is up to the
owner of the root.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators.ledger import file_ledger, run_ledger

RUN_EVENT_SCHEMA = (
    "event_id bigint, id_execucao bigint, event_time timestamp_ntz, snapshot_date date, kind string, "
    "force boolean, status string, total_arquivos int, arquivos_processados int, arquivos_falha int, "
    "total_registros bigint, erro_mensagem string"
)
FILE_EVENT_SCHEMA = (
    "event_id bigint, id_arquivo bigint, id_execucao bigint, event_time timestamp_ntz, grupo_arquivo string, "
    "nome_arquivo string, status string, total_registros bigint, registros_invalidos bigint, erro_mensagem string"
)
COMMIT_SCHEMA = "table_name string, version bigint, folder string"
LOAD_SCHEMA = "table_name string, snapshot string, source_file string, id_execucao bigint"


class CuratedStore:
    """Versioned curated tables plus quarantine, reports and ledger events under one root."""

    def __init__(self, spark: SparkSession, root: str, base_run_events: DataFrame | None = None,
                 base_file_events: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_run_events = base_run_events
        self.base_file_events = base_file_events
        latest = self._log("commits", COMMIT_SCHEMA).groupBy("table_name").agg(
            F.max("version"), F.max_by("folder", "version")
        )
        self.versions: dict[str, tuple[int, str]] = {r[0]: (r[1], r[2]) for r in latest.collect()}

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _log(self, name: str, schema: str) -> DataFrame:
        """An append-only table of the store; empty before its first rows.

        Each addition has a folder of its own, so groups loaded side by side don't disturb each other.
        """
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name, "start"))
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.path(name))

    def _append(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(self.path(name, uuid.uuid4().hex))

    # Curated tables -------------------------------------------------------
    def location(self, table: str) -> str:
        return self.path("tables", table, self.versions[table][1])

    def read(self, table: str) -> DataFrame | None:
        return self.spark.read.parquet(self.location(table)) if table in self.versions else None

    def write(self, table: str, df: DataFrame, key: list[str] | None = None) -> DataFrame:
        """Commit the next version of `table` (rows sorted by key within files) and read it back."""
        version = self.versions.get(table, (0, ""))[0] + 1
        folder = f"v{version:05d}-{uuid.uuid4().hex[:8]}"
        out = df.sortWithinPartitions(*key) if key else df
        out.write.parquet(self.path("tables", table, folder))
        self._append("commits", [(table, version, folder)], COMMIT_SCHEMA)
        self.versions[table] = (version, folder)
        return self.read(table)

    # Staging and quarantine ------------------------------------------------
    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once so several consumers read it without recomputing."""
        path = self.path("staging", f"{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def quarantine(self, table: str, rejects: DataFrame, run_id: int, files: list[tuple[str, str]]) -> None:
        """Add the rows that a run rejected, and note which (snapshot, file) it read."""
        rejects.withColumn("id_execucao", F.lit(run_id).cast("bigint")).write.mode("append").parquet(
            self.path("quarantine", table)
        )
        if files:
            self._append("loads", [(table, *file, run_id) for file in files], LOAD_SCHEMA)

    def quarantined(self, table: str) -> DataFrame:
        """The rejected rows of each file's latest load; a file mended since has none."""
        file = ["snapshot", "source_file"]
        latest = self._log("loads", LOAD_SCHEMA).filter(F.col("table_name") == table)
        latest = latest.groupBy(*file).agg(F.max("id_execucao").alias("id_execucao"))
        return self.spark.read.parquet(self.path("quarantine", table)).join(latest, [*file, "id_execucao"], "left_semi")

    # Ledger ---------------------------------------------------------------
    def append_run_events(self, rows: list[tuple]) -> None:
        self._append("run_events", rows, RUN_EVENT_SCHEMA)

    def append_file_events(self, rows: list[tuple]) -> None:
        self._append("file_events", rows, FILE_EVENT_SCHEMA)

    def _events(self, base: DataFrame | None, name: str, schema: str) -> DataFrame:
        own = self._log(name, schema)
        return own if base is None else own.unionByName(base.select(*own.columns))

    def run_events(self) -> DataFrame:
        return self._events(self.base_run_events, "run_events", RUN_EVENT_SCHEMA)

    def file_events(self) -> DataFrame:
        return self._events(self.base_file_events, "file_events", FILE_EVENT_SCHEMA)

    def runs(self) -> DataFrame:
        return run_ledger(self.run_events())

    def files(self) -> DataFrame:
        return file_ledger(self.file_events())

    def next_ids(self) -> tuple[int, int, int, int]:
        """Next run id, file id, run event id and file event id (one small aggregate each)."""
        r = self.run_events().agg(F.max("id_execucao"), F.max("event_id")).collect()[0]
        f = self.file_events().agg(F.max("id_arquivo"), F.max("event_id")).collect()[0]
        return (r[0] or 0) + 1, (f[0] or 0) + 1, (r[1] or 0) + 1, (f[1] or 0) + 1

    # Reports --------------------------------------------------------------
    def write_report(self, name: str, report: dict) -> str:
        """A JSON report written through Spark, so it lands in the shared folder."""
        path = self.path("reports", name)
        text = json.dumps(report, default=str, ensure_ascii=False)
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return path
