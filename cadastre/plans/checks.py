"""Rule checks over cleaned rows and the ledger, and quarantine reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import BLANK_CHARACTERS_SQL, is_blank
from cadastre.operators.ledger import file_ledger, ledger_violations, run_ledger
from cadastre.operators.load import (
    clean_companies,
    clean_dimensions,
    clean_establishments,
    clean_partners,
    clean_tax_elections,
)
from cadastre.specs import ROW_TABLES


def _check_constraints_sql(label: str) -> str:
    from cadastre.jobs.cleaning import pad_sql
    from cadastre.jobs.ledger import _FILE_LEDGER_CTE

    key = f"({pad_sql('cnpj_basico', 8)} || {pad_sql('cnpj_ordem', 4)} || {pad_sql('cnpj_dv', 2)})"
    return f"""
WITH{_FILE_LEDGER_CTE},
est AS (
    SELECT source_file || ':' || CAST(row_no AS VARCHAR) AS chave, {pad_sql('cnpj_basico', 8)} AS b,
           {pad_sql('cnpj_ordem', 4)} AS o, {pad_sql('cnpj_dv', 2)} AS d, {key} AS k
    FROM establishment_rows WHERE snapshot = '{label}'
),
starts AS (
    SELECT id_execucao, min(event_id) AS start_id FROM run_events WHERE kind = 'start' GROUP BY id_execucao
),
run_status AS (
    SELECT e.id_execucao,
           arg_max(CASE WHEN e.kind = 'start' THEN 'EM_EXECUCAO' ELSE e.status END, e.event_id) AS status
    FROM run_events AS e JOIN starts AS s ON s.id_execucao = e.id_execucao
    WHERE e.event_id >= s.start_id AND (e.kind <> 'start' OR e.event_id = s.start_id)
    GROUP BY e.id_execucao
)
SELECT DISTINCT * FROM (
    SELECT 'estabelecimentos' AS table_name, 'not_null' AS rule, chave FROM est
    WHERE b IS NULL OR o IS NULL OR d IS NULL
    UNION ALL SELECT 'estabelecimentos', 'width', chave FROM est WHERE length(k) <> 14
    UNION ALL SELECT 'estabelecimentos', 'unique', chave FROM est
    WHERE k IN (SELECT k FROM est WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1)
    UNION ALL SELECT 'controle_sincronizacao', 'status_domain', CAST(id_execucao AS VARCHAR) FROM run_status
    WHERE status IS NULL OR status NOT IN ('EM_EXECUCAO', 'SUCESSO', 'FALHA', 'CANCELADO')
    UNION ALL SELECT 'controle_arquivos', 'status_domain', CAST(id_arquivo AS VARCHAR) FROM file_ledger
    WHERE status IS NULL OR status NOT IN ('PENDENTE', 'DOWNLOAD', 'EXTRACAO', 'PROCESSAMENTO', 'SUCESSO', 'FALHA')
    UNION ALL SELECT 'controle_arquivos', 'run_reference', CAST(id_arquivo AS VARCHAR) FROM file_ledger
    WHERE id_execucao IS NULL OR id_execucao NOT IN (SELECT id_execucao FROM starts)
) AS broken
"""


# Rule violations of the 2025-12 establishments and of the ledger, stated in SQL.
CHECK_CONSTRAINTS_SQL = _check_constraints_sql("2025-12")


def establishment_violations(cleaned: DataFrame) -> DataFrame:
    """not_null, width and unique violations of cleaned establishments (before quarantine).

    Key uniqueness is checked with an aggregate on the key followed by a
    join back, so a key repeated many times is counted on the map side and
    its rows are split by adaptive skew handling instead of a single window.
    """
    chave = F.concat_ws(":", F.col("source_file"), F.col("row_no").cast("string"))
    rows = cleaned.select(chave.alias("chave"), "cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnpj_completo")
    not_null = rows.filter(
        F.col("cnpj_basico").isNull() | F.col("cnpj_ordem").isNull() | F.col("cnpj_dv").isNull()
    ).select(F.lit("not_null").alias("rule"), "chave")
    width = rows.filter(F.length("cnpj_completo") != 14).select(F.lit("width").alias("rule"), "chave")
    repeated = (
        rows.filter(F.col("cnpj_completo").isNotNull())
        .groupBy("cnpj_completo").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .select("cnpj_completo")
    )
    unique = rows.join(repeated, "cnpj_completo", "left_semi").select(F.lit("unique").alias("rule"), "chave")
    return not_null.unionByName(width).unionByName(unique).select(
        F.lit("estabelecimentos").alias("table_name"), "rule", "chave"
    )


def check_constraints(establishment_rows: DataFrame, run_events: DataFrame, file_events: DataFrame,
                      label: str, load_time) -> DataFrame:
    """Rows breaking the curated tables' rules, one row per (table_name, rule, chave)."""
    cleaned = clean_establishments(establishment_rows, label, load_time).cleaned
    ledger = ledger_violations(run_ledger(run_events), file_ledger(file_events))
    return establishment_violations(cleaned).unionByName(ledger).distinct()


def quarantine_summary(raw: dict[str, DataFrame], load_time) -> DataFrame:
    """Quarantined rows per table, snapshot and first reason, over every snapshot.

    Quarantine does not depend on the target tables, so all snapshots are
    cleaned in one pass per group instead of replaying the loads.
    """
    parts = [
        clean_companies(raw["company_rows"], None, load_time).rejects.select(F.lit("empresas").alias("table_name"), "snapshot", "reject_reason"),
        clean_establishments(raw["establishment_rows"], None, load_time).rejects.select(F.lit("estabelecimentos").alias("table_name"), "snapshot", "reject_reason"),
        clean_tax_elections(raw["tax_option_rows"], None, load_time).rejects.select(F.lit("simples").alias("table_name"), "snapshot", "reject_reason"),
        clean_partners(raw["partner_rows"], None, load_time).rejects.select(F.lit("socios").alias("table_name"), "snapshot", "reject_reason"),
        clean_dimensions(raw["code_rows"], None, load_time).rejects.select("table_name", "snapshot", "reject_reason"),
    ]
    rejects = parts[0]
    for p in parts[1:]:
        rejects = rejects.unionByName(p)
    return rejects.groupBy("table_name", "snapshot", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


_BLANK_SQL = f"(cnpj_basico IS NULL OR trim(cnpj_basico, {BLANK_CHARACTERS_SQL}) = '')"

# Written and rejected rows per row table, snapshot and file, stated in SQL.
FILE_ROW_METRICS_SQL = "SELECT table_name, snapshot, source_file, " \
    "COUNT(*) FILTER (WHERE NOT blank) AS rows_written, COUNT(*) FILTER (WHERE blank) AS rows_rejected FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, snapshot, source_file, {_BLANK_SQL} AS blank FROM {t}" for t in ROW_TABLES
    ) + ") AS tagged GROUP BY table_name, snapshot, source_file"

# Establishment rows without a company key per snapshot and file, stated in SQL.
WRITE_REJECTS_SQL = (
    f"SELECT snapshot, source_file, COUNT(*) AS rejected FROM establishment_rows WHERE {_BLANK_SQL} "
    "GROUP BY snapshot, source_file"
)


def file_row_metrics(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows written and rejected for a missing company key per table, snapshot and file."""
    out = None
    for table in ROW_TABLES:
        part = raw[table].select(F.lit(table).alias("table_name"), "snapshot", "source_file",
                                 is_blank("cnpj_basico").alias("_blank"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name", "snapshot", "source_file").agg(
        F.count_if(~F.col("_blank")).alias("rows_written"), F.count_if(F.col("_blank")).alias("rows_rejected")
    )
