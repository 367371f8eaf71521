"""Whole loads: one snapshot, a resumed snapshot, or every snapshot in order.

A load routes each file of a snapshot to its group's loader, merges each
group into its curated table as one Spark plan, quarantines rejected rows
and records the run in the ledger. A load that goes on after a failed one
leaves the same tables as a single load would. The driver only loops over
groups and snapshots (a handful each) and collects per-file counts; all row
work runs in Spark.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.functions.dates import snapshot_date
from cadastre.functions.values import archive_group
from cadastre.operators.joins import fits_broadcast
from cadastre.operators.ledger import loaded_files
from cadastre.operators.load import (
    clean_companies,
    clean_dimensions,
    clean_establishments,
    clean_partners,
    clean_tax_elections,
    dedupe_keep_last,
)
from cadastre.operators.merge import SENT_KEYS, assign_partner_ids, replace_partners, upsert, upsert_counts, with_keys
from cadastre.plans.publish import refresh_statistics
from cadastre.plans.store import CuratedStore
from cadastre.specs import DIMENSION_GROUPS, ROW_TABLES

log = logging.getLogger(__name__)

# Curated table, raw table, cleaner and merge key of each loaded group.
GROUP_LOADS = {
    "Empresas": ("empresas", "company_rows", clean_companies, ["cnpj_basico"]),
    "Estabelecimentos": ("estabelecimentos", "establishment_rows", clean_establishments, ["cnpj_completo"]),
    "Simples": ("simples", "tax_option_rows", clean_tax_elections, ["cnpj_basico"]),
    "Socios": ("socios", "partner_rows", clean_partners, None),
    "Dimensoes": ("dimensoes", "code_rows", clean_dimensions, ["table_name", "codigo"]),
}
SYNC_RESULT_SCHEMA = (
    "nome_arquivo string, grupo_arquivo string, skipped boolean, status string, registros bigint, invalidos bigint"
)


def label_date(label: str) -> _dt.date:
    """A 'YYYY-MM' label is its month's first day; 'YYYY-MM-DD' is that day."""
    return _dt.date.fromisoformat(label if len(label) == 10 else f"{label}-01")


def load_group_of(grupo: str) -> str:
    return "Dimensoes" if grupo in DIMENSION_GROUPS else grupo


@dataclass
class FileOutcome:
    name: str
    grupo: str
    skipped: bool
    status: str = "PENDENTE"
    registros: int = 0
    invalidos: int = 0
    error: str | None = None


@dataclass
class SyncResult:
    run_id: int
    label: str
    files: list[FileOutcome] = field(default_factory=list)
    # Per curated table: keys inserted and updated, or partner rows inserted.
    merged: dict[str, dict[str, int]] = field(default_factory=dict)
    # Failures of a group that has no file to blame.
    errors: list[str] = field(default_factory=list)

    @property
    def success(self) -> bool:
        return not self.errors and all(f.status == "SUCESSO" for f in self.files)

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(f.name, f.grupo, f.skipped, f.status, f.registros, f.invalidos) for f in self.files]
        return spark.createDataFrame(rows, SYNC_RESULT_SCHEMA)


class Loader:
    """Loads snapshots of the raw row tables into a CuratedStore."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], store: CuratedStore,
                 load_time: _dt.datetime):
        self.spark, self.raw, self.store, self.load_time = spark, raw, store, load_time

    def snapshot_files(self, label: str, groups: list[str]) -> list[tuple[str, str]]:
        """(file name, group) of every file of a snapshot in the row tables of the groups."""
        names = None
        for table in [GROUP_LOADS[g][1] for g in groups]:
            part = self.raw[table].filter(F.col("snapshot") == label).select("source_file")
            names = part if names is None else names.unionByName(part)
        rows = names.distinct().select("source_file", archive_group("source_file").alias("g")).collect()
        return sorted((r[0], r[1]) for r in rows)

    def loaded_counts(self, label: str) -> dict[str, int]:
        done = loaded_files(self.store.runs(), self.store.files())
        rows = done.filter(F.col("snapshot_date") == snapshot_date(F.lit(label))).collect()
        return {r["nome_arquivo"]: int(r["total_registros"] or 0) for r in rows}

    def _stage(self, name: str, cleaned: DataFrame, files: list[str]) -> tuple[DataFrame | None, dict[str, str]]:
        """The files' cleaned rows, written once, and the error of each file that failed.

        If they can't be written together, each file is tried alone, so a bad one fails alone.
        """
        try:
            return self.store.stage(name, cleaned.filter(F.col("source_file").isin(*files))), {}
        except Exception as exc:
            log.exception("reading %s failed", ", ".join(files) or name)
            if not files:
                raise
            if len(files) == 1:
                return None, {files[0]: str(exc)[:2000]}
        staged, errors = None, {}
        for file in files:
            part, error = self._stage(name, cleaned, [file])
            errors |= error
            if part is not None:
                staged = part if staged is None else staged.unionByName(part)
        return staged, errors

    def _last_rows(self, table: str, kept: DataFrame, key: list[str]) -> DataFrame:
        """`dedupe_keep_last` of stored rows; only those of repeated keys, mostly few, are moved and compared."""
        repeated = kept.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(*key)
        repeated = self.store.stage(f"{table}-repeated", repeated)
        if not fits_broadcast(repeated, SENT_KEYS):
            return self.store.stage(table, dedupe_keep_last(kept, key))
        last = self.store.stage(table, dedupe_keep_last(with_keys(kept, repeated, "left_semi"), key))
        return with_keys(kept, repeated, "left_anti").drop("_tie").unionByName(last)

    def _load_group(self, load_group: str, result: SyncResult, files: list[FileOutcome]) -> None:
        """Load the files of a group that are not skipped, and set their outcome.

        Rows of skipped files are in the curated table already. They still decide which row of
        a key is the snapshot's last, so a pending file never reverts a key. Partners are
        replaced over all files, and a store without the table takes the rows of all files.
        """
        table, raw_name, cleaner, key = GROUP_LOADS[load_group]
        target = self.store.read(table)
        pending = [f.name for f in files if not f.skipped]
        if target is not None and not pending:
            return
        skipped = [f.name for f in files if f.skipped]
        if key is None or target is None:
            pending, skipped = pending + skipped, []
        load = cleaner(self.raw[raw_name].filter(F.col("snapshot") == result.label), None, self.load_time)
        staged, errors = self._stage(f"{table}-{result.label}", load.cleaned, pending)
        for f in files:
            if f.name in errors:
                f.status, f.error = "FALHA", errors[f.name]
        if staged is None or any(f.skipped and f.name in errors for f in files):
            raise RuntimeError(f"{table}: no complete set of files to merge")
        per_file = staged.groupBy("source_file").agg(
            F.count_if(F.col("reject_reason").isNull()), F.count_if(F.col("reject_reason").isNotNull())
        )
        counts = {r[0]: (r[1], r[2]) for r in per_file.collect()}
        read = [(result.label, name) for name in pending if name not in errors]
        self.store.quarantine(table, staged.filter(F.col("reject_reason").isNotNull()).drop("_tie"), result.run_id, read)
        kept = staged.filter(F.col("reject_reason").isNull())
        if key is None:
            current_max = 0 if target is None else (target.agg(F.max("id_socio")).first()[0] or 0)
            batch = assign_partner_ids(kept, current_max).select("id_socio", *load.curated_columns)
            self.store.write(table, replace_partners(target, batch), ["snapshot_date", "cnpj_basico"])
            result.merged[table] = {"inserted": kept.count()}
        else:
            batch = self._last_rows(table, kept, key)
            if skipped:
                # Files are ordered by name before anything else, so the name alone decides.
                loaded = load.kept.filter(F.col("source_file").isin(*skipped))
                loaded = loaded.groupBy(*key).agg(F.max("source_file").alias("_loaded"))
                batch = self.store.stage(table, batch.join(loaded, key, "left").filter("_loaded IS NULL OR source_file > _loaded"))
            batch = batch.select(*load.curated_columns)
            by = ["table_name"] if "table_name" in key else []
            for counted in upsert_counts(target, batch, key, by).collect():
                result.merged[counted["table_name"] if by else table] = {name: counted[name] for name in ("inserted", "updated")}
            self.store.write(table, upsert(target, batch, key), key)
        for f in files:
            if not f.skipped and f.name not in errors:
                f.status, (f.registros, f.invalidos) = "SUCESSO", counts.get(f.name, (0, 0))

    def sync(self, label: str, force: bool = False, groups: list[str] | None = None, statistics: bool = True,
             files: dict[str, str] | None = None, unreadable: dict[str, str] | None = None) -> SyncResult:
        """Load one snapshot, or some of its groups; files already loaded for it are skipped unless forced.

        The files, with their groups, are those in the row tables unless `files` names them;
        `unreadable` names the ones that can't be loaded, with the reason. After a load without
        failures, the statistics of the curated tables are refreshed.
        """
        groups = list(groups or GROUP_LOADS)
        run_id, file_id, run_ev, file_ev = self.store.next_ids()
        now = self.load_time
        files = self.snapshot_files(label, groups) if files is None else sorted(files.items())
        unreadable = unreadable or {}
        done = {} if force else self.loaded_counts(label)
        result = SyncResult(run_id, label)
        by_group: dict[str, list[FileOutcome]] = {group: [] for group in groups}
        for name, grupo in files:
            outcome = FileOutcome(name, grupo, skipped=name in done)
            if outcome.skipped:
                outcome.status, outcome.registros = "SUCESSO", done[name]
            result.files.append(outcome)
            if name in unreadable and not outcome.skipped:
                outcome.status, outcome.error = "FALHA", unreadable[name]
            elif load_group_of(grupo) in by_group:
                by_group[load_group_of(grupo)].append(outcome)
            elif not outcome.skipped:
                outcome.status, outcome.error = "FALHA", f"unknown group {grupo}"
        self.store.append_run_events([
            (run_ev, run_id, now, label_date(label), "start", force, "EM_EXECUCAO", None, None, None, None, None),
            (run_ev + 1, run_id, now, None, "update", None, "EM_EXECUCAO", len(files), None, None, None, None),
        ])

        def load(item):
            load_group, group_files = item
            try:
                self._load_group(load_group, result, group_files)
            except Exception as exc:
                log.exception("loading %s of %s failed", load_group, label)
                result.errors.append(f"{load_group}: {exc}"[:2000])
                for f in group_files:
                    if not f.skipped and f.status != "FALHA":
                        f.status, f.error = "FALHA", str(exc)[:2000]

        try:
            # Groups write different tables, so their Spark jobs run side by side;
            # a failed group only fails its own files.
            with ThreadPoolExecutor(max_workers=len(by_group)) as pool:
                list(pool.map(load, sorted(by_group.items())))
        finally:
            self._record(result, run_id, file_id, run_ev + 2, file_ev, now)
        if result.success and statistics:
            refresh_statistics(self.spark, self.store, [GROUP_LOADS[g][0] for g in groups])
        return result

    def _record(self, result: SyncResult, run_id: int, file_id: int, run_ev: int, file_ev: int, now) -> None:
        file_rows = []
        for i, f in enumerate(result.files):
            fid = file_id + i
            file_rows.append((file_ev, fid, run_id, now, f.grupo, f.name, "PENDENTE", None, None, None))
            file_rows.append((file_ev + 1, fid, run_id, now, None, None, f.status, f.registros, f.invalidos, f.error))
            file_ev += 2
        if file_rows:
            self.store.append_file_events(file_rows)
        failed = sum(f.status != "SUCESSO" for f in result.files)
        status = "SUCESSO" if result.success else "FALHA"
        total = sum(f.registros for f in result.files if f.status == "SUCESSO")
        self.store.append_run_events([
            (run_ev, run_id, now, None, "update", None, status, len(result.files),
             len(result.files) - failed, failed, total, None if result.success else "; ".join([f"{failed} file(s) failed", *result.errors])),
        ])
        self.store.write_report(f"run-{run_id:06d}", {
            "id_execucao": run_id, "snapshot": result.label, "status": status,
            "merged": result.merged, "errors": result.errors, "files": [f.__dict__ for f in result.files],
        })

    def history(self, labels: list[str] | None = None) -> list[SyncResult]:
        """Load every snapshot present in the row tables, oldest label first, forced."""
        if labels is None:
            names = None
            for table in [*ROW_TABLES, "code_rows"]:
                part = self.raw[table].select("snapshot")
                names = part if names is None else names.unionByName(part)
            labels = sorted(r[0] for r in names.distinct().collect())
        labels = sorted(labels)
        return [self.sync(label, force=True, statistics=label == labels[-1]) for label in labels]


def key_history(store: CuratedStore) -> DataFrame:
    """(table_name, chave, snapshot_date) of every key of the keyed curated tables."""
    parts = [
        store.read("empresas").select(F.lit("empresas").alias("table_name"), F.col("cnpj_basico").alias("chave"), "snapshot_date"),
        store.read("simples").select(F.lit("simples").alias("table_name"), F.col("cnpj_basico").alias("chave"), "snapshot_date"),
        store.read("estabelecimentos").select(F.lit("estabelecimentos").alias("table_name"), F.col("cnpj_completo").alias("chave"), "snapshot_date"),
        store.read("dimensoes").select("table_name", F.col("codigo").alias("chave"), "snapshot_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(store: CuratedStore) -> DataFrame:
    """One labelled row count per main curated table."""
    out = None
    for name in ("empresas", "estabelecimentos", "socios", "simples"):
        part = store.read(name).agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("tabela"), "count")
        out = part if out is None else out.unionByName(part)
    return out
