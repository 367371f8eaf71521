"""Jobs over the load ledger: runs, files and downloads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.functions.dates import snapshot_date
from cadastre.operators import ledger
from cadastre.session import new_work_dir
from cadastre.sources.listings import list_snapshots
from cadastre.tables import read_table


# ---------------------------------------------------------------------------
# The file and download folds stated in SQL over the event tables, to test the
# jobs. Values are wrapped in structs so that a NULL value still counts as the
# value of the last event.
_FILE_LEDGER_CTE = """
file_ledger AS (
    SELECT id_arquivo, first.r AS id_execucao, first.g AS grupo_arquivo, first.n AS nome_arquivo, status,
           first.t AS data_inicio,
           CASE WHEN last_id > first.e THEN last_time END AS data_fim,
           CASE WHEN tot.i > first.e THEN tot.v END AS total_registros,
           CASE WHEN inv.i > first.e THEN inv.v END AS registros_invalidos,
           CASE WHEN err.i > first.e THEN err.v END AS erro_mensagem
    FROM (
        SELECT id_arquivo,
               arg_min({'e': event_id, 'r': id_execucao, 'g': grupo_arquivo, 'n': nome_arquivo, 't': event_time},
                       event_id) AS first,
               max(event_id) AS last_id,
               arg_max(status, event_id) AS status,
               arg_max(event_time, event_id) AS last_time,
               arg_max({'i': event_id, 'v': total_registros}, event_id) FILTER (WHERE total_registros IS NOT NULL) AS tot,
               arg_max({'i': event_id, 'v': registros_invalidos}, event_id)
                   FILTER (WHERE registros_invalidos IS NOT NULL) AS inv,
               arg_max({'i': event_id, 'v': left(erro_mensagem, 2000)}, event_id)
                   FILTER (WHERE erro_mensagem IS NOT NULL AND erro_mensagem <> '') AS err
        FROM file_events GROUP BY id_arquivo
    ) AS folded
)"""
_RUNS_CTE = """
runs AS (
    SELECT id_execucao, arg_min(snapshot_date, event_id) AS snapshot_date
    FROM run_events WHERE kind = 'start' GROUP BY id_execucao
)"""
_LOADED_CTE = """
loaded AS (
    SELECT r.snapshot_date, f.nome_arquivo,
           CAST(coalesce(arg_max({'v': f.total_registros}, f.id_arquivo).v, 0) AS BIGINT) AS total_registros
    FROM file_ledger AS f JOIN runs AS r ON r.id_execucao = f.id_execucao
    WHERE f.status = 'SUCESSO'
    GROUP BY r.snapshot_date, f.nome_arquivo
)"""
_DOWNLOADS_CTE = """
downloads AS (
    SELECT snapshot_date, nome_arquivo,
           arg_min({'v': grupo_arquivo}, event_id).v AS grupo_arquivo,
           arg_max(status, event_id) AS status,
           arg_max({'v': tamanho_bytes}, event_id) FILTER (WHERE tamanho_bytes IS NOT NULL).v AS tamanho_bytes,
           arg_max({'v': caminho_local}, event_id) FILTER (WHERE caminho_local IS NOT NULL).v AS caminho_local,
           arg_min(event_time, event_id) AS data_inicio,
           arg_max(event_time, event_id) AS data_fim,
           arg_max({'v': left(erro_mensagem, 2000)}, event_id).v AS erro_mensagem
    FROM download_events GROUP BY snapshot_date, nome_arquivo
)"""

_RUN_LEDGER_CTE = """
first_starts AS (
    SELECT id_execucao, min(event_id) AS start_id FROM run_events WHERE kind = 'start' GROUP BY id_execucao
),
opened AS (
    SELECT e.id_execucao, e.event_id AS start_id, e.event_time AS inicio, e.snapshot_date AS run_date
    FROM run_events AS e JOIN first_starts AS f ON f.id_execucao = e.id_execucao AND f.start_id = e.event_id
),
live AS (
    SELECT e.*, o.run_date, o.inicio
    FROM run_events AS e JOIN opened AS o ON o.id_execucao = e.id_execucao
    WHERE e.event_id >= o.start_id AND (e.kind <> 'start' OR e.event_id = o.start_id)
),
forced AS (SELECT event_id AS f_id, event_time AS f_time, run_date FROM live WHERE kind = 'start' AND force),
marked AS (
    SELECT l.id_execucao, l.event_id, l.run_date,
           CASE WHEN l.kind = 'start' THEN TRUE ELSE l.status = 'EM_EXECUCAO' END AS running,
           (SELECT min(n.event_id) FROM live AS n WHERE n.id_execucao = l.id_execucao AND n.event_id > l.event_id)
               AS next_own,
           (SELECT min(f.f_id) FROM forced AS f WHERE f.run_date = l.run_date AND f.f_id > l.event_id) AS next_force
    FROM live AS l
),
stops AS (
    SELECT m.id_execucao, m.next_force AS event_id, f.f_time AS event_time
    FROM marked AS m JOIN forced AS f ON f.f_id = m.next_force
    WHERE m.running AND (m.next_own IS NULL OR m.next_force < m.next_own)
),
steps AS (
    SELECT id_execucao, event_id, event_time, kind,
           CASE WHEN kind = 'start' THEN 'EM_EXECUCAO' ELSE status END AS status,
           total_arquivos, arquivos_processados, arquivos_falha, total_registros, erro_mensagem
    FROM live
    UNION ALL
    SELECT id_execucao, event_id, event_time, 'stop', 'FALHA', NULL, NULL, NULL, NULL, 'Interrompida por --force'
    FROM stops
),
folded AS (
    SELECT id_execucao,
           arg_max(status, event_id) AS status,
           arg_max(total_arquivos, event_id) FILTER (WHERE kind = 'update' AND total_arquivos IS NOT NULL)
               AS total_arquivos,
           arg_max(arquivos_processados, event_id)
               FILTER (WHERE kind = 'update' AND arquivos_processados IS NOT NULL) AS arquivos_processados,
           arg_max(arquivos_falha, event_id) FILTER (WHERE kind = 'update' AND arquivos_falha IS NOT NULL)
               AS arquivos_falha,
           arg_max(total_registros, event_id) FILTER (WHERE kind = 'update' AND total_registros IS NOT NULL)
               AS total_registros,
           arg_max(left(erro_mensagem, 4000), event_id)
               FILTER (WHERE kind <> 'start' AND erro_mensagem IS NOT NULL AND erro_mensagem <> '') AS erro_mensagem,
           arg_max(event_time, event_id)
               FILTER (WHERE kind = 'stop' OR (kind = 'update' AND status IN ('SUCESSO', 'FALHA', 'CANCELADO')))
               AS data_fim_execucao,
           arg_max(event_time, event_id) FILTER (WHERE kind = 'update' AND status IN ('SUCESSO', 'FALHA', 'CANCELADO'))
               AS last_final
    FROM steps GROUP BY id_execucao
),
run_ledger AS (
    SELECT o.id_execucao, o.run_date AS snapshot_date, f.status, o.inicio AS data_inicio_execucao,
           f.data_fim_execucao, f.total_arquivos, f.arquivos_processados, f.arquivos_falha, f.total_registros,
           CAST(round_even((epoch_us(f.last_final) - epoch_us(o.inicio)) / 1000000.0, 0) AS INTEGER)
               AS duracao_segundos,
           f.erro_mensagem
    FROM opened AS o JOIN folded AS f ON f.id_execucao = o.id_execucao
)"""

# The run ledger, with forced stops, and the reports read from it, stated in SQL.
RUN_LEDGER_SQL = "WITH" + _RUN_LEDGER_CTE + " SELECT * FROM run_ledger"
RECENT_RUNS_SQL = "WITH" + _RUN_LEDGER_CTE + """
SELECT * FROM run_ledger ORDER BY data_inicio_execucao DESC, id_execucao DESC LIMIT 5"""
RUN_STATUS_SQL = "WITH" + _RUN_LEDGER_CTE + "," + _FILE_LEDGER_CTE + """,
latest AS (SELECT * FROM run_ledger ORDER BY data_inicio_execucao DESC, id_execucao DESC LIMIT 1)
SELECT r.id_execucao, r.status AS run_status, r.data_inicio_execucao, r.data_fim_execucao,
       CASE WHEN f.id_arquivo IS NOT NULL THEN
           CAST(row_number() OVER (ORDER BY f.data_inicio NULLS LAST, f.id_arquivo NULLS LAST) AS INTEGER) END
           AS file_order,
       f.id_arquivo, f.grupo_arquivo, f.nome_arquivo, f.status, f.data_inicio, f.data_fim, f.total_registros,
       f.registros_invalidos, f.erro_mensagem
FROM latest AS r LEFT JOIN file_ledger AS f ON f.id_execucao = r.id_execucao"""
SNAPSHOTS_NEEDING_SYNC_SQL = "WITH" + _RUN_LEDGER_CTE + """,
hrefs AS (
    SELECT unnest(regexp_extract_all(body, '<(?:[A-Za-z_][A-Za-z0-9_.-]*:)?href>([^<]*)</', 1)) AS href
    FROM listing_pages
    WHERE source = 'primary'
      AND NOT regexp_full_match(regexp_extract(rtrim(url, '/'), '([^/]*)$', 1), '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
),
labels AS (
    SELECT DISTINCT regexp_extract(rtrim(href, '/'), '([^/]*)$', 1) AS label FROM hrefs
),
dates AS (
    SELECT TRY_CAST(CASE WHEN length(label) = 7 THEN label || '-01' ELSE label END AS DATE) AS snapshot_date
    FROM labels WHERE regexp_full_match(label, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
    UNION SELECT snapshot_date FROM run_ledger
)
SELECT d.snapshot_date,
       CASE WHEN bool_or(r.status = 'SUCESSO') THEN 'done' WHEN bool_or(r.status = 'EM_EXECUCAO') THEN 'busy'
            ELSE 'pending' END AS state
FROM dates AS d LEFT JOIN run_ledger AS r ON r.snapshot_date = d.snapshot_date
WHERE d.snapshot_date IS NOT NULL
GROUP BY d.snapshot_date"""
FILE_LEDGER_SQL = "WITH" + _FILE_LEDGER_CTE + " SELECT * FROM file_ledger"
UPSERT_DOWNLOADS_SQL = "WITH" + _DOWNLOADS_CTE + " SELECT * FROM downloads"
LOADED_FILES_SQL = "WITH" + _FILE_LEDGER_CTE + "," + _RUNS_CTE + "," + _LOADED_CTE + " SELECT * FROM loaded"
RUN_SUMMARY_SQL = "WITH" + _FILE_LEDGER_CTE + """
SELECT id_execucao, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE status = 'SUCESSO') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'FALHA') AS failed,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCESSO', 'FALHA')) AS other,
       CAST(coalesce(sum(CASE WHEN status = 'SUCESSO' THEN coalesce(total_registros, 0) END), 0) AS BIGINT) AS rows,
       coalesce(list_sort(list(nome_arquivo) FILTER (WHERE status = 'FALHA' AND nome_arquivo IS NOT NULL)), [])
           AS failed_files,
       COUNT(*) FILTER (WHERE status = 'FALHA') = 0 AS success
FROM file_ledger GROUP BY id_execucao"""
FAILED_FILES_LAST_RUN_SQL = "WITH" + _FILE_LEDGER_CTE + """
SELECT id_arquivo, nome_arquivo, status, erro_mensagem FROM file_ledger
WHERE status = 'FALHA' AND id_execucao = (SELECT max(id_execucao) FROM run_events WHERE kind = 'start')"""
DOWNLOADED_NOT_LOADED_SQL = "WITH" + _FILE_LEDGER_CTE + "," + _RUNS_CTE + "," + _LOADED_CTE + "," + _DOWNLOADS_CTE + """
SELECT d.snapshot_date, d.nome_arquivo, coalesce(d.caminho_local, '') AS caminho_local
FROM downloads AS d
WHERE d.status = 'BAIXADO' AND NOT EXISTS (
    SELECT 1 FROM loaded AS l WHERE l.snapshot_date = d.snapshot_date AND l.nome_arquivo = d.nome_arquivo)"""


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.run_ledger(read_table(spark, tables_dir, "run_events"))


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.file_ledger(read_table(spark, tables_dir, "file_events"))


def loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.loaded_files(runs(spark, tables_dir), files(spark, tables_dir))


def run_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every sync run."""
    return runs(spark, tables_dir)


def file_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every file of every run."""
    return files(spark, tables_dir)


def upsert_downloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current download state per snapshot and file."""
    return ledger.upsert_downloads(read_table(spark, tables_dir, "download_events"))


def loaded_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that succeeded in any run of each snapshot."""
    return loaded(spark, tables_dir)


def snapshots_needing_sync_job(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """done / busy / pending per snapshot offered by the primary server or seen in the ledger."""
    pages = read_table(spark, tables_dir, "listing_pages")
    offered = list_snapshots(pages).filter(F.col("source") == "primary").select(
        snapshot_date("snapshot_label").alias("snapshot_date")
    ).filter(F.col("snapshot_date").isNotNull())
    return ledger.snapshot_states(runs(spark, tables_dir), offered, force)


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: files by outcome, rows and failed names, also written as a JSON report."""
    summary = ledger.run_summary(files(spark, tables_dir))
    path = new_work_dir(spark, "run-summary") + "/report.json"
    summary.write.mode("overwrite").json(path)
    return spark.read.schema(summary.schema).json(path)


def recent_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recently started runs."""
    return ledger.recent_runs(runs(spark, tables_dir))


def run_status_job(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The latest started run (or a given one) with its files in start order."""
    return ledger.run_status(runs(spark, tables_dir), files(spark, tables_dir), run_id)


def failed_files_last_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed files of the run with the greatest id."""
    return ledger.failed_files_last_run(runs(spark, tables_dir), files(spark, tables_dir))


def downloaded_not_loaded_job(spark: SparkSession, tables_dir: str,
                              snapshot: _dt.date | str | None = None) -> DataFrame:
    """Files downloaded but not loaded yet, for one snapshot date or all."""
    downloads = ledger.upsert_downloads(read_table(spark, tables_dir, "download_events"))
    return ledger.downloaded_not_loaded(downloads, loaded(spark, tables_dir), snapshot)
