"""Current state of the load ledger, folded from append-only events.

Writers append events instead of updating control rows in place; these
operators fold them back into the rows in-place updates would have left.
Every fold is a `groupBy` with `max_by`/`min_by` on the event order, so
each entity's events are combined partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.dates import seconds_between
from cadastre.specs import (
    FILE_ERROR_WIDTH,
    FILE_STATUSES,
    FORCED_STOP_MESSAGE,
    RUN_ERROR_WIDTH,
    RUN_FINAL_STATUSES,
    RUN_STATUSES,
)

RUN_COUNTERS = ("total_arquivos", "arquivos_processados", "arquivos_falha", "total_registros")
RUN_LEDGER_COLUMNS = [
    "id_execucao", "snapshot_date", "status", "data_inicio_execucao", "data_fim_execucao",
    "total_arquivos", "arquivos_processados", "arquivos_falha", "total_registros",
    "duracao_segundos", "erro_mensagem",
]
FILE_LEDGER_COLUMNS = [
    "id_arquivo", "id_execucao", "grupo_arquivo", "nome_arquivo", "status", "data_inicio", "data_fim",
    "total_registros", "registros_invalidos", "erro_mensagem",
]


def _last(value: Column | str, order: Column | str, when: Column | None = None) -> Column:
    """Value of the greatest `order` among rows where `when` holds (NULL if none)."""
    value = F.col(value) if isinstance(value, str) else value
    order = F.col(order) if isinstance(order, str) else order
    return F.max_by(value, order if when is None else F.when(when, order))


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _forced_stops(events: DataFrame) -> DataFrame:
    """Stop events that forced starts impose on other running runs of the same date.

    A run that is running after its event r is stopped by the first forced
    start of its snapshot date after r, unless its own next event comes
    first. The next forced start is found with one window per date, read from
    the latest event back, so that each row only adds to the result so far.
    """
    force_mark = (F.col("kind") == "start") & F.coalesce(F.col("force"), F.lit(False))
    per_date = Window.partitionBy("run_date").orderBy(F.desc("event_id")).rowsBetween(Window.unboundedPreceding, -1)
    per_run = Window.partitionBy("id_execucao").orderBy("event_id")
    marked = events.withColumns({
        "_next_force": F.min(F.when(force_mark, F.struct("event_id", "event_time"))).over(per_date),
        "_next_own": F.lead("event_id").over(per_run),
        "_running": F.when(F.col("kind") == "start", F.lit(True)).otherwise(F.col("status") == "EM_EXECUCAO"),
    })
    stopped = marked.filter(
        F.col("_running") & F.col("_next_force").isNotNull()
        & (F.col("_next_own").isNull() | (F.col("_next_force.event_id") < F.col("_next_own")))
    )
    return stopped.select(
        "id_execucao",
        F.col("_next_force.event_id").alias("event_id"),
        F.col("_next_force.event_time").alias("event_time"),
        F.lit("stop").alias("kind"),
        F.lit("FALHA").alias("status"),
        F.lit(FORCED_STOP_MESSAGE).alias("erro_mensagem"),
    )


def run_ledger(run_events: DataFrame) -> DataFrame:
    """One row per started run, as the run's in-place updates would leave it."""
    ev = run_events.select(
        "event_id", "id_execucao", "event_time", "snapshot_date", "kind", "force", "status",
        *RUN_COUNTERS, "erro_mensagem",
    )
    starts = (
        ev.filter(F.col("kind") == "start")
        .groupBy("id_execucao")
        .agg(F.min_by(F.struct("event_id", "event_time", "snapshot_date"), F.col("event_id")).alias("_s"))
        .select(
            "id_execucao",
            F.col("_s.event_id").alias("start_id"),
            F.col("_s.event_time").alias("data_inicio_execucao"),
            F.col("_s.snapshot_date").alias("run_date"),
        )
    )
    # Events before a run's start, or of a run never started, change nothing.
    live = ev.join(starts, "id_execucao").filter(F.col("event_id") >= F.col("start_id"))
    live = live.filter((F.col("kind") != "start") | (F.col("event_id") == F.col("start_id")))
    stops = _forced_stops(live)

    updates = live.filter(F.col("kind") == "update").select(
        "id_execucao", "event_id", "event_time", "kind", "status", *RUN_COUNTERS, "erro_mensagem",
    )
    opened = live.filter(F.col("kind") == "start").select(
        "id_execucao", "event_id", "event_time", "kind", F.lit("EM_EXECUCAO").alias("status"),
        *[F.lit(None).cast(ev.schema[c].dataType).alias(c) for c in RUN_COUNTERS],
        F.lit(None).cast("string").alias("erro_mensagem"),
    )
    stop_rows = stops.select(
        "id_execucao", "event_id", "event_time", "kind", "status",
        *[F.lit(None).cast(ev.schema[c].dataType).alias(c) for c in RUN_COUNTERS],
        "erro_mensagem",
    )
    folded_events = opened.unionByName(updates).unionByName(stop_rows)

    is_update = F.col("kind") == "update"
    final_update = is_update & F.col("status").isin(*RUN_FINAL_STATUSES)
    ends = final_update | (F.col("kind") == "stop")
    folded = folded_events.groupBy("id_execucao").agg(
        _last("status", "event_id").alias("status"),
        *[_last(c, "event_id", is_update & F.col(c).isNotNull()).alias(c) for c in RUN_COUNTERS],
        _last(F.substring("erro_mensagem", 1, RUN_ERROR_WIDTH), "event_id",
              _non_empty(F.col("erro_mensagem"))).alias("erro_mensagem"),
        _last("event_time", "event_id", ends).alias("data_fim_execucao"),
        _last("event_time", "event_id", final_update).alias("_last_final_time"),
    )
    return (
        starts.join(folded, "id_execucao")
        .withColumn("duracao_segundos", seconds_between(F.col("data_inicio_execucao"), F.col("_last_final_time")))
        .withColumnRenamed("run_date", "snapshot_date")
        .select(*RUN_LEDGER_COLUMNS)
    )


def file_ledger(file_events: DataFrame) -> DataFrame:
    """One row per file of a run, as its in-place updates would leave it."""
    ev = file_events
    first = F.min_by(
        F.struct("event_id", "id_execucao", "grupo_arquivo", "nome_arquivo", "status", "event_time"),
        F.col("event_id"),
    )
    # Counts and error of the first event are ignored, so each "last" value
    # keeps its event id and is used only when it comes from a later event.
    def last_with_id(value: Column, when: Column) -> Column:
        return _last(F.struct(F.col("event_id").alias("id"), value.alias("v")), "event_id", when)

    erro = F.substring("erro_mensagem", 1, FILE_ERROR_WIDTH)
    folded = ev.groupBy("id_arquivo").agg(
        first.alias("_first"),
        _last("status", "event_id").alias("status"),
        _last("event_time", "event_id").alias("_last_time"),
        last_with_id(F.col("total_registros"), F.col("total_registros").isNotNull()).alias("_total"),
        last_with_id(F.col("registros_invalidos"), F.col("registros_invalidos").isNotNull()).alias("_invalid"),
        last_with_id(erro, _non_empty(F.col("erro_mensagem"))).alias("_erro"),
        F.max("event_id").alias("_last_id"),
    )
    first_id = F.col("_first.event_id")
    later = F.col("_last_id") > first_id

    def from_later(c: str) -> Column:
        return F.when(F.col(f"{c}.id") > first_id, F.col(f"{c}.v"))

    return folded.select(
        "id_arquivo",
        F.col("_first.id_execucao").alias("id_execucao"),
        F.col("_first.grupo_arquivo").alias("grupo_arquivo"),
        F.col("_first.nome_arquivo").alias("nome_arquivo"),
        F.col("status"),
        F.col("_first.event_time").alias("data_inicio"),
        F.when(later, F.col("_last_time")).alias("data_fim"),
        from_later("_total").alias("total_registros"),
        from_later("_invalid").alias("registros_invalidos"),
        from_later("_erro").alias("erro_mensagem"),
    )


DOWNLOAD_COLUMNS = [
    "snapshot_date", "nome_arquivo", "grupo_arquivo", "status", "tamanho_bytes", "caminho_local",
    "data_inicio", "data_fim", "erro_mensagem",
]


def upsert_downloads(download_events: DataFrame) -> DataFrame:
    """Download state per (snapshot_date, nome_arquivo) with the coalescing rules.

    Status, end time and error come from the last event; size and path keep
    the last non-NULL value; group and start time come from the first event.
    """
    ev = download_events
    return ev.groupBy("snapshot_date", "nome_arquivo").agg(
        F.min_by("grupo_arquivo", "event_id").alias("grupo_arquivo"),
        _last("status", "event_id").alias("status"),
        _last("tamanho_bytes", "event_id", F.col("tamanho_bytes").isNotNull()).alias("tamanho_bytes"),
        _last("caminho_local", "event_id", F.col("caminho_local").isNotNull()).alias("caminho_local"),
        F.min_by("event_time", "event_id").alias("data_inicio"),
        _last("event_time", "event_id").alias("data_fim"),
        _last(F.substring("erro_mensagem", 1, FILE_ERROR_WIDTH), "event_id").alias("erro_mensagem"),
    ).select(*DOWNLOAD_COLUMNS)


def loaded_files(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Files that succeeded in any run of a snapshot, with the row count of the latest success."""
    ok = files.filter(F.col("status") == "SUCESSO").join(
        runs.select("id_execucao", "snapshot_date"), "id_execucao"
    )
    return ok.groupBy("snapshot_date", "nome_arquivo").agg(
        F.coalesce(F.max_by("total_registros", "id_arquivo"), F.lit(0)).cast("bigint").alias("total_registros")
    )


def snapshot_states(runs: DataFrame, snapshot_dates: DataFrame, force: bool = False) -> DataFrame:
    """Per snapshot date: 'done', 'busy' or 'pending'; everything is pending when forced.

    A run whose start named no date belongs to no snapshot and adds no row.
    """
    dates = (
        snapshot_dates.select("snapshot_date").unionByName(runs.select("snapshot_date"))
        .filter(F.col("snapshot_date").isNotNull()).distinct()
    )
    flags = runs.groupBy("snapshot_date").agg(
        F.bool_or(F.col("status") == "SUCESSO").alias("_done"),
        F.bool_or(F.col("status") == "EM_EXECUCAO").alias("_busy"),
    )
    state = (
        F.lit("pending") if force
        else F.when(F.col("_done"), "done").when(F.col("_busy"), "busy").otherwise("pending")
    )
    return dates.join(flags, "snapshot_date", "left").select("snapshot_date", state.alias("state"))


def run_summary(files: DataFrame) -> DataFrame:
    """Per run: files by outcome, rows of succeeded files and the sorted failed names."""
    ok = F.col("status") == "SUCESSO"
    failed = F.col("status") == "FALHA"
    return files.groupBy("id_execucao").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(~ok & ~failed | F.col("status").isNull()).alias("other"),
        F.coalesce(F.sum(F.when(ok, F.coalesce(F.col("total_registros"), F.lit(0)))), F.lit(0)).cast("bigint").alias("rows"),
        F.sort_array(F.collect_list(F.when(failed, F.col("nome_arquivo")))).alias("failed_files"),
    ).withColumn("success", F.col("failed") == 0)


def recent_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently started runs."""
    return runs.orderBy(F.desc("data_inicio_execucao"), F.desc("id_execucao")).limit(n)


RUN_STATUS_COLUMNS = [
    "id_execucao", "run_status", "data_inicio_execucao", "data_fim_execucao", "file_order", "id_arquivo",
    "grupo_arquivo", "nome_arquivo", "status", "data_inicio", "data_fim", "total_registros",
    "registros_invalidos", "erro_mensagem",
]


def run_status(runs: DataFrame, files: DataFrame, run_id: int | None = None) -> DataFrame:
    """A run (or the latest started one) with each of its files in start order."""
    if run_id is None:
        run = runs.orderBy(F.desc("data_inicio_execucao"), F.desc("id_execucao")).limit(1)
    else:
        run = runs.filter(F.col("id_execucao") == run_id)
    run = run.select(
        "id_execucao", F.col("status").alias("run_status"), "data_inicio_execucao", "data_fim_execucao"
    )
    joined = run.join(files.withColumn("_has_file", F.lit(True)), "id_execucao", "left")
    order = Window.partitionBy("id_execucao").orderBy(
        F.asc_nulls_last("data_inicio"), F.asc_nulls_last("id_arquivo")
    )
    return joined.withColumn(
        "file_order", F.when(F.col("_has_file"), F.row_number().over(order))
    ).select(*RUN_STATUS_COLUMNS)


def failed_files_last_run(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Failed files of the run with the greatest id."""
    last = runs.agg(F.max("id_execucao").alias("id_execucao"))
    return (
        files.filter(F.col("status") == "FALHA")
        .join(F.broadcast(last), "id_execucao", "left_semi")
        .select("id_arquivo", "nome_arquivo", "status", "erro_mensagem")
    )


def downloaded_not_loaded(downloads: DataFrame, loaded: DataFrame, snapshot_date=None) -> DataFrame:
    """Files downloaded for a snapshot (all when None) but not yet loaded."""
    done = downloads.filter(F.col("status") == "BAIXADO")
    if snapshot_date is not None:
        done = done.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return (
        done.select("snapshot_date", "nome_arquivo", F.coalesce("caminho_local", F.lit("")).alias("caminho_local"))
        .join(loaded.select("snapshot_date", "nome_arquivo"), ["snapshot_date", "nome_arquivo"], "left_anti")
    )


def ledger_violations(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Status-domain and file-to-run violations of the two control tables."""
    run_bad = runs.filter(~F.col("status").isin(*RUN_STATUSES) | F.col("status").isNull()).select(
        F.lit("controle_sincronizacao").alias("table_name"), F.lit("status_domain").alias("rule"),
        F.col("id_execucao").cast("string").alias("chave"),
    )
    file_bad = files.filter(~F.col("status").isin(*FILE_STATUSES) | F.col("status").isNull()).select(
        F.lit("controle_arquivos").alias("table_name"), F.lit("status_domain").alias("rule"),
        F.col("id_arquivo").cast("string").alias("chave"),
    )
    orphans = files.join(runs.select("id_execucao"), "id_execucao", "left_anti").select(
        F.lit("controle_arquivos").alias("table_name"), F.lit("run_reference").alias("rule"),
        F.col("id_arquivo").cast("string").alias("chave"),
    )
    return run_bad.unionByName(file_bad).unionByName(orphans)
