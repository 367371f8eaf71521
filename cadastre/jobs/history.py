"""Jobs that follow establishments over time, with the same results stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastre.jobs.loads import LOAD_ESTABLISHMENTS_SQL
from cadastre.operators import history
from cadastre.operators.load import clean_establishments, clean_partners
from cadastre.tables import DEFAULT_LOAD_TIME, DEFAULT_SNAPSHOT, read_table


def business_demography_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Monthly openings, closures and stock of establishments per state and activity division."""
    raw, columns = read_table(spark, tables_dir, "establishment_rows"), history.DEMOGRAPHY_COLUMNS
    return history.business_demography(clean_establishments(raw, label, DEFAULT_LOAD_TIME, columns).table_of(columns))


def establishment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all establishments over the monthly dumps, with their periods."""
    return history.establishment_history(read_table(spark, tables_dir, "establishment_rows"), DEFAULT_LOAD_TIME)


def partners_at_entry_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The partners of one dump, each with its company's head office as it was when the partner entered."""
    partners = clean_partners(read_table(spark, tables_dir, "partner_rows"), label, DEFAULT_LOAD_TIME).table
    wanted = ["cnpj_basico", "identificador_socio", "nome_socio_razao_social", "cnpj_cpf_socio", "data_entrada_sociedade"]
    return history.partners_at_entry(partners.select(wanted), establishment_history_job(spark, tables_dir))


BUSINESS_DEMOGRAPHY_SQL = f"""
WITH known AS (
    SELECT uf, substr(cnae_fiscal, 1, 2) AS divisao, data_inicio_atividade AS opened,
           CASE WHEN situacao_cadastral = '08' THEN data_situacao_cadastral END AS closed
    FROM ({LOAD_ESTABLISHMENTS_SQL}) AS loaded
    WHERE data_inicio_atividade IS NOT NULL
      AND (situacao_cadastral IS DISTINCT FROM '08' OR data_situacao_cadastral >= data_inicio_atividade)
), events AS (
    SELECT uf, divisao, date_trunc('month', opened)::DATE AS mes, 1 AS abertas, 0 AS fechadas FROM known
    UNION ALL
    SELECT uf, divisao, date_trunc('month', closed)::DATE, 0, 1 FROM known WHERE closed IS NOT NULL
)
SELECT uf, divisao, mes, sum(abertas)::BIGINT AS abertas, sum(fechadas)::BIGINT AS fechadas,
       (sum(sum(abertas) - sum(fechadas)) OVER (PARTITION BY uf, divisao ORDER BY mes))::BIGINT AS estoque
FROM events GROUP BY uf, divisao, mes
"""
