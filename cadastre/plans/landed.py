"""Load landed archives end to end: from ZIP files to the curated tables of a lasting store.

Each snapshot is one run. Its archives are staged first, and what could be read is loaded; a bad
archive fails alone and makes the run a failed one. Loading the snapshot again then reads only
the archives that are not loaded yet. Staged rows stay in the store, because rows of files
loaded earlier still decide which row of a key is the last.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.dates import snapshot_date
from cadastre.functions.values import archive_group, last_path_segment
from cadastre.operators.ledger import snapshot_states
from cadastre.plans.stage import stage_archives
from cadastre.plans.store import CuratedStore
from cadastre.plans.sync import GROUP_LOADS, Loader
from cadastre.specs import DIMENSION_GROUPS, SPEC_BY_GROUP

log = logging.getLogger(__name__)

RESULT_SCHEMA = "snapshot string, table_name string, run_status string, inserted bigint, updated bigint, quarantined bigint"


def _staged_rows(store: CuratedStore, group: str) -> DataFrame:
    """The staged rows of a group, of all snapshots staged so far."""
    columns = SPEC_BY_GROUP[group].raw_columns
    schema = ", ".join(["row_no bigint", *(f"{c} string" for c in columns), "snapshot string", "source_file string"])
    path = store.path("landed", "staged", group)
    empty = store.spark.createDataFrame([], schema)
    empty.write.mode("ignore").partitionBy("snapshot", "source_file").parquet(path)
    return store.spark.read.schema(schema).parquet(path)


def _raw_tables(store: CuratedStore) -> dict[str, DataFrame]:
    tables = {raw: _staged_rows(store, group) for group, (_, raw, _, _) in GROUP_LOADS.items() if group in SPEC_BY_GROUP}
    codes = None
    for group in DIMENSION_GROUPS:
        part = _staged_rows(store, group)
        codes = part if codes is None else codes.unionByName(part)
    return tables | {"code_rows": codes}


def _stage(landed: DataFrame, store: CuratedStore, label: str) -> dict[str, dict]:
    """The staging report of each archive by its name; it is there even where staging failed."""
    folder = store.path("landed", "reports", f"{label}-{store.next_ids()[0]:06d}")
    try:
        report = stage_archives(landed, folder, label, store.path("landed"))
    except Exception:
        log.exception("staging archives of %s failed", label)
        report = store.spark.read.json(f"{folder}/report")
    return {row["nome_arquivo"]: row.asDict() for row in report.collect()}


def sync_landed(landed: DataFrame, store: CuratedStore, load_time: _dt.datetime, force: bool = False) -> DataFrame:
    """Load every snapshot of the landed archives, oldest label first; one row per run and table.

    A snapshot that is done or has a run going is left alone unless forced. Rows are given for
    tables with at least one readable archive: keys inserted and updated (for partners, rows
    inserted), and records quarantined while staging or loading.
    """
    spark = store.spark
    archives = landed.filter(F.col("path").rlike(r"^landing/[^/]+/[^/]+\.zip$")).select(
        F.element_at(F.split("path", "/"), 2).alias("snapshot"), last_path_segment("path").alias("name"), "path"
    )
    names = archives.select("snapshot", "name", F.coalesce(archive_group("name"), F.lit("")).alias("grupo")).collect()
    labels, rows = sorted({row["snapshot"] for row in names}), []
    for label in labels:
        date = spark.createDataFrame([(label,)], "label string").select(snapshot_date("label").alias("snapshot_date"))
        state = snapshot_states(store.runs(), date, force).join(date, "snapshot_date").first()["state"]
        if state != "pending":
            log.warning("snapshot %s is %s and was not loaded", label, state)
            continue
        files = {row["name"]: row["grupo"] for row in names if row["snapshot"] == label}
        loader = Loader(spark, {}, store, load_time)
        loaded = {} if force else loader.loaded_counts(label)
        waiting = [f"landing/{label}/{name}" for name in files if name not in loaded]
        report = _stage(landed.filter(F.col("path").isin(*waiting)), store, label)
        loader.raw = _raw_tables(store)
        unreadable = {name: f"archive is {r['verdict']}" for name, r in report.items() if r["status"] != "done"}
        result = loader.sync(label, force, files=files, unreadable=unreadable)
        rejected = {f.name: f.invalidos for f in result.files if not f.skipped}
        tables = {}
        for name, r in report.items():
            if r["status"] == "done":
                table = SPEC_BY_GROUP[files[name]].table
                tables[table] = tables.get(table, 0) + r["rows_invalid"] + rejected.get(name, 0)
        status = "SUCESSO" if result.success else "FALHA"
        for table, quarantined in sorted(tables.items()):
            merged = result.merged.get(table, {})
            rows.append((label, table, status, merged.get("inserted", 0), merged.get("updated", 0), quarantined))
    return spark.createDataFrame(rows, RESULT_SCHEMA)
