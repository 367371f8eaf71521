"""Jobs that load one snapshot's groups, merge them and read the company view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.jobs.stores import loaded_group
from cadastre.operators import view as views
from cadastre.operators.load import PARTNER_COLUMNS, dedupe_keep_last
from cadastre.operators.merge import assign_partner_ids, upsert, upsert_counts
from cadastre.tables import DEFAULT_LOAD_TIME, DEFAULT_SNAPSHOT, Curated, read_table


def load_companies_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                       load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Typed companies of one snapshot, one row per key."""
    return loaded_group(spark, tables_dir, "Empresas", label, load_time)


def load_establishments_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                            load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Typed establishments of one snapshot, one row per full key."""
    return loaded_group(spark, tables_dir, "Estabelecimentos", label, load_time)


def load_tax_elections_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                           load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Typed tax-option rows of one snapshot, one row per company key."""
    return loaded_group(spark, tables_dir, "Simples", label, load_time)


def load_dimensions_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                        load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The six code tables of one snapshot as (table_name, codigo, descricao, ...)."""
    return loaded_group(spark, tables_dir, "Dimensoes", label, load_time)


def replace_partners_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                         load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Partners of one snapshot loaded into an empty table, with surrogate ids."""
    return loaded_group(spark, tables_dir, "Socios", label, load_time).select(*PARTNER_COLUMNS)


def assign_partner_ids_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                           current_max: int = 0) -> DataFrame:
    """Surrogate ids of the kept partner rows above a current maximum."""
    kept = Curated(spark, tables_dir, label).partners.kept
    return assign_partner_ids(kept, current_max).select("source_file", "row_no", "id_socio")


def _two_company_snapshots(spark, tables_dir, load_time):
    target = Curated(spark, tables_dir, "2025-11", load_time).companies.table
    batch = Curated(spark, tables_dir, "2025-12", load_time).companies.table
    return target, batch


def upsert_job(spark: SparkSession, tables_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Companies of 2025-12 merged over those of 2025-11."""
    target, batch = _two_company_snapshots(spark, tables_dir, load_time)
    return upsert(target, batch, ["cnpj_basico"])


def upsert_counts_job(spark: SparkSession, tables_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Inserted and updated key counts of that merge."""
    target, batch = _two_company_snapshots(spark, tables_dir, load_time)
    return upsert_counts(target, batch, ["cnpj_basico"])


# Raw company rows, the last per snapshot and exact key, stated in SQL: ties on the
# ordinal go to the greatest remaining values, NULL counting as smallest.
DEDUPE_KEEP_LAST_SQL = """
SELECT * FROM company_rows
QUALIFY row_number() OVER (
    PARTITION BY snapshot, cnpj_basico
    ORDER BY source_file DESC, row_no DESC, snapshot DESC NULLS LAST, cnpj_basico DESC NULLS LAST,
             razao_social DESC NULLS LAST, natureza_juridica DESC NULLS LAST,
             qualificacao_responsavel DESC NULLS LAST, capital_social DESC NULLS LAST,
             porte_empresa DESC NULLS LAST, ente_federativo_responsavel DESC NULLS LAST) = 1
"""


def dedupe_keep_last_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw company rows, the last per snapshot and exact raw key."""
    rows = read_table(spark, tables_dir, "company_rows")
    return dedupe_keep_last(rows, ["snapshot", "cnpj_basico"]).select(*rows.columns)


# The duplicate count stated in SQL over the raw company_rows table.
COUNT_DUPLICATE_ROWS_SQL = """
SELECT snapshot, CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT snapshot, cnpj_basico, COUNT(*) AS n FROM company_rows GROUP BY snapshot, cnpj_basico) AS per_key
GROUP BY snapshot
"""


def _load_companies_sql(label: str, load_time: str) -> str:
    from cadastre.jobs.cleaning import pad_sql, text_chain_sql

    w = {"razao_social": 150, "natureza_juridica": 4, "qualificacao_responsavel": 2, "porte_empresa": 2,
         "ente_federativo_responsavel": 50}
    texts = ", ".join(f"{text_chain_sql(c, n, False)} AS {c}" for c, n in w.items())
    capital = (
        "CASE WHEN regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(v AS DECIMAL(18,2)) END"
    )
    from cadastre.jobs.cleaning import _strip_sql

    strip_key = _strip_sql("raw_key")
    return f"""
WITH cleaned AS (
    SELECT source_file, row_no, cnpj_basico AS raw_key,
           substring({pad_sql('cnpj_basico', 8)}, 1, 8) AS cnpj_basico, {texts},
           {_strip_sql('replace(capital_social, chr(44), chr(46))')} AS v
    FROM company_rows WHERE snapshot = '{label}'
), kept AS (
    SELECT * FROM cleaned
    WHERE raw_key IS NOT NULL AND {strip_key} <> ''
      AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL AND qualificacao_responsavel IS NOT NULL
)
SELECT cnpj_basico, razao_social, natureza_juridica, qualificacao_responsavel, {capital} AS capital_social,
       porte_empresa, ente_federativo_responsavel, CAST('{label}-01' AS DATE) AS snapshot_date,
       TIMESTAMP '{load_time}' AS data_carga
FROM kept
QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY source_file DESC, row_no DESC) = 1
"""


# The companies of 2025-12 loaded with the fixed load time, stated in SQL.
LOAD_COMPANIES_SQL = _load_companies_sql("2025-12", "2026-01-01 00:00:00")


def _count_by_status_sql(label: str) -> str:
    from cadastre.jobs.cleaning import _strip_sql, pad_sql, text_chain_sql
    from cadastre.specs import SITUACAO_LABELS

    labels = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SITUACAO_LABELS.items())
    key = f"({pad_sql('cnpj_basico', 8)} || {pad_sql('cnpj_ordem', 4)} || {pad_sql('cnpj_dv', 2)})"
    return f"""
WITH cleaned AS (
    SELECT source_file, row_no, {_strip_sql('cnpj_basico')} AS stripped_key, {key} AS cnpj_completo,
           {text_chain_sql('situacao_cadastral', 2)} AS situacao_cadastral
    FROM establishment_rows WHERE snapshot = '{label}'
), latest AS (
    SELECT * FROM cleaned
    WHERE stripped_key IS NOT NULL AND stripped_key <> '' AND length(cnpj_completo) = 14
    QUALIFY row_number() OVER (PARTITION BY cnpj_completo ORDER BY source_file DESC, row_no DESC) = 1
)
SELECT CASE situacao_cadastral {labels} ELSE situacao_cadastral END AS situacao_cadastral_descricao,
       COUNT(*) AS count
FROM latest GROUP BY 1
"""


# Establishments of 2025-12 per decoded registration status, stated in SQL.
COUNT_BY_STATUS_SQL = _count_by_status_sql("2025-12")


def _date_sql(c: str) -> str:
    from cadastre.jobs.cleaning import reshape_sql

    r = reshape_sql(c)
    return (f"(CASE WHEN regexp_full_match({r}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substring({r}, 1, 4) <> '0000' "
            f"THEN TRY_CAST({r} AS DATE) END)")


def _establishments_sql(label: str, load_time: str) -> str:
    from cadastre.jobs.cleaning import _strip_sql, pad_sql, text_chain_sql
    from cadastre.specs import ESTABELECIMENTOS as spec

    parts = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    cols = []
    for c in spec.raw_columns:
        if c in parts:
            cols.append(f"{pad_sql(c, spec.widths[c])} AS {c}")
        elif c in spec.dates:
            cols.append(f"{_date_sql(c)} AS {c}")
        else:
            cols.append(f"{text_chain_sql(c, spec.widths[c])} AS {c}")
    return f"""
    SELECT {pad_sql('cnpj_basico', 8)} || {pad_sql('cnpj_ordem', 4)} || {pad_sql('cnpj_dv', 2)} AS cnpj_completo,
           {", ".join(cols)}, CAST('{label}-01' AS DATE) AS snapshot_date, TIMESTAMP '{load_time}' AS data_carga
    FROM establishment_rows
    WHERE snapshot = '{label}' AND {_strip_sql('cnpj_basico')} <> ''
      AND length({pad_sql('cnpj_basico', 8)} || {pad_sql('cnpj_ordem', 4)} || {pad_sql('cnpj_dv', 2)}) = 14
    QUALIFY row_number() OVER (PARTITION BY cnpj_completo ORDER BY source_file DESC, row_no DESC) = 1
"""


def _tax_options_sql(label: str, load_time: str) -> str:
    from cadastre.jobs.cleaning import _SCRUB_SQL, _strip_sql, nullify_sql, pad_sql
    from cadastre.specs import SIMPLES as spec

    def flag(c):
        return f"NULLIF({_SCRUB_SQL.replace('@COL@', nullify_sql(_strip_sql(c)))}, '')"

    dates = ", ".join(f"{_date_sql(c)} AS {c}" for c in spec.dates)
    return f"""
    SELECT cnpj_basico, opcao_pelo_simples, data_opcao_simples, data_exclusao_simples, opcao_mei, data_opcao_mei,
           data_exclusao_mei, snapshot_date, data_carga FROM (
        SELECT source_file, row_no, {pad_sql('cnpj_basico', 8)} AS cnpj_basico,
               {flag('opcao_pelo_simples')} AS opcao_pelo_simples, {flag('opcao_mei')} AS opcao_mei, {dates},
               CAST('{label}-01' AS DATE) AS snapshot_date, TIMESTAMP '{load_time}' AS data_carga
        FROM tax_option_rows WHERE snapshot = '{label}' AND {_strip_sql('cnpj_basico')} <> ''
    ) AS cleaned
    WHERE length(cnpj_basico) <= 8 AND coalesce(length(opcao_pelo_simples), 0) <= 1
      AND coalesce(length(opcao_mei), 0) <= 1
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY source_file DESC, row_no DESC) = 1
"""


def _dimensions_sql(label: str, load_time: str) -> str:
    from cadastre.jobs.cleaning import _SCRUB_SQL, _strip_sql, nullify_sql
    from cadastre.specs import DIMENSIONS

    widths = " ".join(f"WHEN '{d.table}' THEN {d.widths['codigo']}" for d in DIMENSIONS)
    groups = "|".join(d.group for d in DIMENSIONS)
    desc = _strip_sql(_SCRUB_SQL.replace("@COL@", f"coalesce({nullify_sql(_strip_sql('descricao'))}, '')"))
    return f"""
    SELECT table_name, codigo, descricao, snapshot_date, data_carga FROM (
        SELECT source_file, row_no, lower(regexp_extract(source_file, '^({groups})[.]zip$', 1)) AS table_name,
               {_strip_sql('codigo')} AS codigo, {desc} AS descricao, length({_strip_sql('descricao')}) AS desc_len,
               CAST('{label}-01' AS DATE) AS snapshot_date, TIMESTAMP '{load_time}' AS data_carga
        FROM code_rows WHERE snapshot = '{label}'
    ) AS cleaned
    WHERE table_name <> '' AND {nullify_sql('codigo')} IS NOT NULL
      AND length(codigo) <= CASE table_name {widths} END AND coalesce(desc_len, 0) <= 255
    QUALIFY row_number() OVER (PARTITION BY table_name, codigo ORDER BY source_file DESC, row_no DESC) = 1
"""


def _company_view_sql(label: str, load_time: str, columns: str = "*", tail: str = "") -> str:
    from cadastre.specs import PORTE_LABELS, SITUACAO_LABELS

    def case(c, labels, otherwise):
        return f"CASE {c} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items()) + f" ELSE {otherwise} END"

    joins = "\n".join(
        f"LEFT JOIN (SELECT codigo, descricao FROM d WHERE table_name = '{table}') AS {alias} ON {alias}.codigo = {src}"
        for alias, table, src in (
            ("nat", "naturezas", "c.natureza_juridica"), ("qual", "qualificacoes", "c.qualificacao_responsavel"),
            ("mot", "motivos", "e.motivo_situacao_cadastral"), ("cnae", "cnaes", "e.cnae_fiscal"),
            ("mun", "municipios", "e.municipio"), ("pais", "paises", "e.pais"),
        )
    )
    return f"""
WITH e AS ({_establishments_sql(label, load_time)}),
     c AS ({_load_companies_sql(label, load_time)}),
     t AS ({_tax_options_sql(label, load_time)}),
     d AS ({_dimensions_sql(label, load_time)}),
     v AS (
    SELECT e.*, c.razao_social, c.natureza_juridica, c.qualificacao_responsavel, c.capital_social, c.porte_empresa,
           c.ente_federativo_responsavel, t.opcao_pelo_simples, t.data_opcao_simples, t.data_exclusao_simples,
           t.opcao_mei, t.data_opcao_mei, t.data_exclusao_mei,
           nat.descricao AS natureza_juridica_descricao, qual.descricao AS qualificacao_responsavel_descricao,
           mot.descricao AS motivo_situacao_cadastral_descricao, cnae.descricao AS cnae_fiscal_descricao,
           mun.descricao AS municipio_descricao, pais.descricao AS pais_descricao,
           substring(e.cnpj_completo, 1, 2) || '.' || substring(e.cnpj_completo, 3, 3) || '.'
             || substring(e.cnpj_completo, 6, 3) || '/' || substring(e.cnpj_completo, 9, 4) || '-'
             || substring(e.cnpj_completo, 13, 2) AS cnpj_formatado,
           {case('c.porte_empresa', PORTE_LABELS, 'c.porte_empresa')} AS porte_empresa_descricao,
           CASE e.identificador_matriz_filial WHEN '1' THEN 'Matriz' WHEN '2' THEN 'Filial' ELSE 'Desconhecido' END
             AS tipo_unidade,
           {case('e.situacao_cadastral', SITUACAO_LABELS, 'e.situacao_cadastral')} AS situacao_cadastral_descricao
    FROM e
    LEFT JOIN c ON c.cnpj_basico = e.cnpj_basico
    LEFT JOIN t ON t.cnpj_basico = e.cnpj_basico
    {joins})
SELECT {columns} FROM v {tail}
"""


_T = "2026-01-01 00:00:00"
# The curated tables and the company view of 2025-12, stated in SQL.
LOAD_ESTABLISHMENTS_SQL = _establishments_sql("2025-12", _T)
LOAD_TAX_ELECTIONS_SQL = _tax_options_sql("2025-12", _T)
LOAD_DIMENSIONS_SQL = _dimensions_sql("2025-12", _T)
COMPANY_VIEW_SQL = _company_view_sql("2025-12", _T)
DECODE_CODES_SQL = _company_view_sql(
    "2025-12", _T, "cnpj_completo, porte_empresa_descricao, tipo_unidade, situacao_cadastral_descricao"
)
VIEW_QUALITY_REPORT_SQL = _company_view_sql("2025-12", _T, """
    COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE length(cnpj_completo) <> 14) AS bad_key_length,
    COUNT(*) FILTER (WHERE NOT regexp_full_match(cnpj_formatado, '[0-9]{2}[.][0-9]{3}[.][0-9]{3}/[0-9]{4}-[0-9]{2}'))
      AS bad_mask,
    COUNT(*) FILTER (WHERE situacao_cadastral IS NOT NULL AND situacao_cadastral_descricao IS NULL)
      AS missing_status_label,
    COUNT(*) FILTER (WHERE razao_social IS NULL OR razao_social = '') AS missing_name,
    COUNT(*) FILTER (WHERE snapshot_date IS NULL) AS missing_snapshot_date,
    COUNT(*) FILTER (WHERE uf = 'SP') AS rows_in_state,
    COUNT(*) FILTER (WHERE opcao_pelo_simples IS NULL) AS no_tax_option""")
SEARCH_COMPANIES_SQL = _company_view_sql(
    "2025-12", _T, "cnpj_formatado, razao_social, municipio_descricao, cnae_fiscal_descricao",
    "WHERE situacao_cadastral = '02' AND uf = 'SP' AND starts_with(cnae_fiscal, '62') ORDER BY cnpj_completo LIMIT 100",
)


def count_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, all raw company rows whose exact key occurs more than once."""
    rows = read_table(spark, tables_dir, "company_rows")
    per_key = rows.groupBy("snapshot", "cnpj_basico").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("snapshot").agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows")
    )


def company_view_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                     load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The full 55-column company view of one snapshot."""
    return Curated(spark, tables_dir, label, load_time).view()


def decode_codes_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Decoded size, unit type and status labels per establishment."""
    cols = ["cnpj_completo", "porte_empresa_descricao", "tipo_unidade", "situacao_cadastral_descricao"]
    return Curated(spark, tables_dir, label).view(cols)


def count_by_status_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Establishments per decoded registration status, largest first."""
    return views.count_by_status(Curated(spark, tables_dir, label).view(views.COUNT_BY_STATUS_COLUMNS))


def view_quality_report_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                            state: str = "SP") -> DataFrame:
    """One row of integrity counts over the view."""
    return views.view_quality_report(Curated(spark, tables_dir, label).view(views.QUALITY_REPORT_COLUMNS), state)


def unknown_codes_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Status and unit-type values outside their allowed sets."""
    return views.unknown_codes(Curated(spark, tables_dir, label).view(views.UNKNOWN_CODES_COLUMNS))


def search_companies_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                         state: str = "SP", activity_prefix: str = "62") -> DataFrame:
    """First hundred active establishments of a state by activity prefix."""
    view = Curated(spark, tables_dir, label).view(views.SEARCH_COLUMNS)
    return views.search_companies(view, state, activity_prefix)


def lookup_company_job(spark: SparkSession, tables_dir: str, key: str | None = None,
                       label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """One establishment by full key; without a key, the smallest key of the view."""
    view = Curated(spark, tables_dir, label).view(views.LOOKUP_COLUMNS)
    if key is not None:
        return views.lookup_company(view, key)
    first = view.agg(F.min("cnpj_completo").alias("_k"))
    return view.join(F.broadcast(first), F.col("cnpj_completo") == F.col("_k"), "left_semi").select(
        *views.LOOKUP_COLUMNS
    )


_C11 = _load_companies_sql("2025-11", _T)
_C12 = _load_companies_sql("2025-12", _T)
# Companies of 2025-12 merged over those of 2025-11, and the merge's counts, stated in SQL.
UPSERT_SQL = f"""
WITH target AS ({_C11}), batch AS ({_C12})
SELECT * FROM batch
UNION ALL
SELECT * FROM target WHERE cnpj_basico NOT IN (SELECT cnpj_basico FROM batch)
"""
UPSERT_COUNTS_SQL = f"""
WITH target AS ({_C11}), batch AS ({_C12})
SELECT COUNT(*) FILTER (WHERE t.cnpj_basico IS NULL) AS inserted,
       COUNT(*) FILTER (WHERE t.cnpj_basico IS NOT NULL) AS updated
FROM batch AS b LEFT JOIN target AS t ON t.cnpj_basico = b.cnpj_basico
"""
# Unknown status and unit-type values of the 2025-12 view, stated in SQL.
UNKNOWN_CODES_SQL = _company_view_sql("2025-12", _T, "DISTINCT 'situacao_cadastral' AS column_name, situacao_cadastral AS value", """
    WHERE situacao_cadastral IS NOT NULL AND situacao_cadastral NOT IN ('01', '02', '03', '04', '08')
    UNION SELECT DISTINCT 'tipo_unidade', tipo_unidade FROM v
    WHERE tipo_unidade IS NOT NULL AND tipo_unidade NOT IN ('Matriz', 'Filial', 'Desconhecido')""")
# The view row of the smallest full key, stated in SQL.
LOOKUP_COMPANY_SQL = _company_view_sql(
    "2025-12", _T,
    "cnpj_completo, cnpj_formatado, razao_social, situacao_cadastral_descricao, municipio_descricao",
    "WHERE cnpj_completo = (SELECT min(cnpj_completo) FROM v)",
)
