"""Jobs that apply one cleaning rule to every raw row.

Each job takes (spark, tables_dir) and returns a DataFrame with one row
per input row: narrow projections over a pruned Parquet scan, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.functions.dates import flexible_date, reshape_compact_dates, validate_iso_dates
from cadastre.functions.text import (
    BLANK_CLASS_RE2,
    default_required_text,
    is_blank,
    nullify_sentinels,
    scrub_control_chars,
    strip_text,
    truncate_to_width,
)
from cadastre.functions.values import compose_full_key, format_full_key, pad_key, parse_comma_decimal
from cadastre.operators.load import filter_dimension_codes, stamp_lineage
from cadastre.specs import ESTABELECIMENTOS, SENTINEL_TOKENS
from cadastre.tables import DEFAULT_LOAD_TIME, read_table

META = ["snapshot", "source_file", "row_no"]

# ---------------------------------------------------------------------------
# The column rules stated again in SQL over the raw tables, to test the jobs.
_STRIP = "regexp_replace(@COL@, '^" + BLANK_CLASS_RE2 + "+|" + BLANK_CLASS_RE2 + "+$', '', 'g')"
_TOKENS = ", ".join(f"'{t}'" for t in ("", *SENTINEL_TOKENS))


def _strip_sql(c: str) -> str:
    return _STRIP.replace("@COL@", c)


def _pad_sql(c: str, width: int) -> str:
    s = _strip_sql(c)
    return f"(CASE WHEN length({s}) < {width} THEN lpad({s}, {width}, '0') ELSE {s} END)"


def _reshape_sql(c: str) -> str:
    s = _strip_sql(c)
    p = f"lpad({s}, 8, '0')"
    return (f"(CASE WHEN {s} IS NULL OR {s} = '' OR {s} = '0' THEN '' "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,8}}') THEN substring({p}, 1, 4) || '-' || substring({p}, 5, 2) "
            f"|| '-' || substring({p}, 7, 2) ELSE '' END)")


def _full_key_sql() -> str:
    return f"({_pad_sql('cnpj_basico', 8)} || {_pad_sql('cnpj_ordem', 4)} || {_pad_sql('cnpj_dv', 2)})"


def nullify_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END)"


def text_chain_sql(c: str, width: int | None, first_sentinel_step: bool = True) -> str:
    """The curated text rule in SQL: strip, sentinels, width, sentinels, controls, '' to NULL."""
    v = _strip_sql(c)
    if first_sentinel_step:
        v = nullify_sql(v)
    if width is not None:
        v = f"substring({v}, 1, {width})"
    v = nullify_sql(v)
    v = _SCRUB_SQL.replace("@COL@", v)
    return f"NULLIF({v}, '')"


def pad_sql(c: str, width: int) -> str:
    return _pad_sql(c, width)


def reshape_sql(c: str) -> str:
    return _reshape_sql(c)


STRIP_TEXT_SQL = (
    f"SELECT snapshot, source_file, row_no, {_strip_sql('nome_fantasia')} AS nome_fantasia, "
    f"{_strip_sql('logradouro')} AS logradouro FROM establishment_rows"
)
NULLIFY_SENTINELS_SQL = (
    "SELECT snapshot, source_file, row_no, "
    f"CASE WHEN razao_social IN ({_TOKENS}) THEN NULL ELSE razao_social END AS razao_social, "
    f"CASE WHEN natureza_juridica IN ({_TOKENS}) THEN NULL ELSE natureza_juridica END AS natureza_juridica "
    "FROM company_rows"
)
RESHAPE_COMPACT_DATES_SQL = (
    f"SELECT snapshot, source_file, row_no, {_reshape_sql('data_situacao_cadastral')} AS data_situacao_cadastral, "
    f"{_reshape_sql('data_inicio_atividade')} AS data_inicio_atividade FROM establishment_rows"
)
VALIDATE_ISO_DATES_SQL = (
    "SELECT snapshot, source_file, row_no, "
    + ", ".join(
        f"CASE WHEN regexp_full_match(d{i}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substring(d{i}, 1, 4) <> '0000' "
        f"THEN TRY_CAST(d{i} AS DATE) END AS {c}"
        for i, c in enumerate(("data_situacao_cadastral", "data_inicio_atividade"))
    )
    + f" FROM (SELECT *, {_reshape_sql('data_situacao_cadastral')} AS d0, {_reshape_sql('data_inicio_atividade')} AS d1 "
    "FROM establishment_rows) AS reshaped"
)
PARSE_COMMA_DECIMAL_SQL = (
    "SELECT snapshot, source_file, row_no, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
    "THEN TRY_CAST(v AS DECIMAL(18,2)) END AS capital_social FROM ("
    f"SELECT *, {_strip_sql('replace(capital_social, chr(44), chr(46))')} AS v FROM company_rows) AS t"
)
PAD_KEYS_SQL = f"SELECT snapshot, source_file, row_no, {_pad_sql('cnpj_basico', 8)} AS cnpj_basico FROM company_rows"
COMPOSE_FULL_KEY_SQL = f"SELECT snapshot, source_file, row_no, {_full_key_sql()} AS cnpj_completo FROM establishment_rows"
TRUNCATE_TO_WIDTH_SQL = (
    "SELECT snapshot, source_file, row_no, substring(nome_fantasia, 1, 55) AS nome_fantasia, "
    "substring(complemento, 1, 156) AS complemento, substring(cnae_fiscal_secundaria, 1, 1000) AS cnae_fiscal_secundaria "
    "FROM establishment_rows"
)
_SCRUB = "replace(replace(replace(replace({c}, chr(0), ''), chr(9), ' '), chr(10), ' '), chr(13), ' ')"
_SCRUB_SQL = _SCRUB.replace("{c}", "@COL@")
SCRUB_CONTROL_CHARS_SQL = (
    f"SELECT snapshot, source_file, row_no, {_SCRUB.replace('{c}', 'nome_fantasia')} AS nome_fantasia, "
    f"{_SCRUB.replace('{c}', 'logradouro')} AS logradouro FROM establishment_rows"
)
DEFAULT_REQUIRED_TEXT_SQL = (
    "SELECT 'code_rows' AS table_name, snapshot, source_file, row_no, coalesce(descricao, '') AS value FROM code_rows "
    "UNION ALL SELECT 'partner_rows', snapshot, source_file, row_no, coalesce(nome_socio_razao_social, '') "
    "FROM partner_rows"
)
FORMAT_FULL_KEY_SQL = (
    "SELECT snapshot, source_file, row_no, k AS cnpj_completo, substring(k, 1, 2) || '.' || substring(k, 3, 3) || '.' "
    "|| substring(k, 6, 3) || '/' || substring(k, 9, 4) || '-' || substring(k, 13, 2) AS cnpj_formatado "
    f"FROM (SELECT *, {_full_key_sql()} AS k FROM establishment_rows) AS keyed"
)
_BLANK_KEY = f"(cnpj_basico IS NULL OR {_strip_sql('cnpj_basico')} = '')"
SPLIT_MISSING_KEY_SQL = (
    f"SELECT snapshot, source_file, row_no, cnpj_basico, CASE WHEN {_BLANK_KEY} THEN 'missing_key' END AS reject_reason "
    "FROM establishment_rows"
)
FILTER_FULL_KEY_SQL = (
    "SELECT snapshot, source_file, row_no, k AS cnpj_completo, "
    "CASE WHEN k IS NULL OR length(k) <> 14 THEN 'bad_key_length' END AS reject_reason "
    f"FROM (SELECT *, {_full_key_sql()} AS k FROM establishment_rows WHERE NOT {_BLANK_KEY}) AS kept"
)


STAMP_LINEAGE_SQL = (
    "SELECT snapshot, source_file, row_no, CASE WHEN regexp_full_match(snapshot, '[0-9]{4}-[0-9]{2}') "
    "THEN TRY_CAST(snapshot || '-01' AS DATE) WHEN regexp_full_match(snapshot, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(snapshot AS DATE) END AS snapshot_date, TIMESTAMP '2026-01-01 00:00:00' AS data_carga "
    "FROM company_rows"
)
FILTER_DIMENSION_CODES_SQL = (
    f"SELECT snapshot, source_file, row_no, {nullify_sql(_strip_sql('codigo'))} AS codigo, "
    f"{nullify_sql(_strip_sql('descricao'))} AS descricao FROM code_rows "
    f"WHERE {nullify_sql(_strip_sql('codigo'))} IS NOT NULL"
)


def _real_date_sql(d: str) -> str:
    return (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substring({d}, 1, 4) <> '0000' "
            f"THEN TRY_CAST({d} AS DATE) END)")


def _flexible_date_sql(c: str) -> str:
    s = _strip_sql(c)
    p = f"(CASE WHEN length({s}) < 8 THEN lpad({s}, 8, '0') ELSE {s} END)"
    hyph = f"substring({p}, 1, 4) || '-' || substring({p}, 5, 2) || '-' || substring({p}, 7, 2)"
    return (f"(CASE WHEN {s} IS NULL OR {s} = '' THEN NULL "
            f"WHEN length({s}) = 10 AND substring({s}, 5, 1) = '-' AND substring({s}, 8, 1) = '-' "
            f"THEN {_real_date_sql(s)} "
            f"WHEN regexp_full_match({p}, '[0-9]{{8}}') AND {p} <> '00000000' THEN {_real_date_sql(hyph)} END)")


CLEAN_FRAME_SQL = (
    f"SELECT snapshot, source_file, row_no, CASE WHEN {_strip_sql('nome_fantasia')} IN ('', 'nan', 'None') THEN NULL "
    f"ELSE {_strip_sql('nome_fantasia')} END AS nome_fantasia, "
    + ", ".join(f"{_flexible_date_sql(c)} AS {c}" for c in ESTABELECIMENTOS.dates)
    + " FROM establishment_rows"
)


def _establishments(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "establishment_rows")


def _companies(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "company_rows")


def strip_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade name and street with surrounding white space removed."""
    return _establishments(spark, tables_dir).select(
        *META, strip_text("nome_fantasia").alias("nome_fantasia"), strip_text("logradouro").alias("logradouro")
    )


def nullify_sentinels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company name and legal form with '' and placeholder tokens as NULL."""
    return _companies(spark, tables_dir).select(
        *META,
        nullify_sentinels("razao_social").alias("razao_social"),
        nullify_sentinels("natureza_juridica").alias("natureza_juridica"),
    )


def reshape_compact_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two establishment dates reshaped from YYYYMMDD to YYYY-MM-DD text."""
    return _establishments(spark, tables_dir).select(
        *META,
        reshape_compact_dates("data_situacao_cadastral").alias("data_situacao_cadastral"),
        reshape_compact_dates("data_inicio_atividade").alias("data_inicio_atividade"),
    )


def validate_iso_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reshaped dates kept as DATE when they are real calendar dates."""
    return _establishments(spark, tables_dir).select(
        *META,
        validate_iso_dates(reshape_compact_dates("data_situacao_cadastral")).alias("data_situacao_cadastral"),
        validate_iso_dates(reshape_compact_dates("data_inicio_atividade")).alias("data_inicio_atividade"),
    )


def clean_frame_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass clean: stripped text, compact or ISO dates, empty markers as NULL."""
    markers = ("", "nan", "None")
    name = strip_text("nome_fantasia")
    return _establishments(spark, tables_dir).select(
        *META,
        F.when(~name.isin(*markers), name).alias("nome_fantasia"),
        *[flexible_date(c).alias(c) for c in ESTABELECIMENTOS.dates],
    )


def parse_comma_decimal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share capital parsed from comma-decimal text."""
    return _companies(spark, tables_dir).select(*META, parse_comma_decimal("capital_social").alias("capital_social"))


def pad_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company keys stripped and zero-padded to eight characters."""
    return _companies(spark, tables_dir).select(*META, pad_key("cnpj_basico", 8).alias("cnpj_basico"))


def compose_full_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-character establishment key from its three padded parts."""
    return _establishments(spark, tables_dir).select(
        *META, compose_full_key("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj_completo")
    )


def truncate_to_width_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three establishment texts cut to their declared widths."""
    w = ESTABELECIMENTOS.widths
    return _establishments(spark, tables_dir).select(
        *META,
        *[truncate_to_width(c, w[c]).alias(c) for c in ("nome_fantasia", "complemento", "cnae_fiscal_secundaria")],
    )


def scrub_control_chars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade name and street with NUL deleted and tab/LF/CR as spaces."""
    return _establishments(spark, tables_dir).select(
        *META,
        scrub_control_chars("nome_fantasia").alias("nome_fantasia"),
        scrub_control_chars("logradouro").alias("logradouro"),
    )


def default_required_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing code descriptions and partner names as ''."""
    codes = read_table(spark, tables_dir, "code_rows").select(
        F.lit("code_rows").alias("table_name"), *META, default_required_text("descricao").alias("value")
    )
    partners = read_table(spark, tables_dir, "partner_rows").select(
        F.lit("partner_rows").alias("table_name"), *META,
        default_required_text("nome_socio_razao_social").alias("value"),
    )
    return codes.unionByName(partners)


def stamp_lineage_job(spark: SparkSession, tables_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Snapshot date and a fixed load time on every company row."""
    return stamp_lineage(_companies(spark, tables_dir).select(*META), load_time)


def format_full_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The composed key and its XX.XXX.XXX/XXXX-XX mask."""
    key = compose_full_key("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    return _establishments(spark, tables_dir).select(
        *META, key.alias("cnpj_completo"), format_full_key(key).alias("cnpj_formatado")
    )


def split_missing_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each establishment row with reject_reason 'missing_key' when its key is blank."""
    return _establishments(spark, tables_dir).select(
        *META, "cnpj_basico", F.when(is_blank("cnpj_basico"), F.lit("missing_key")).alias("reject_reason")
    )


def filter_full_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a key: reject_reason 'bad_key_length' unless the full key has 14 characters."""
    key = compose_full_key("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    kept = _establishments(spark, tables_dir).filter(~is_blank("cnpj_basico"))
    return kept.select(*META, key.alias("cnpj_completo")).withColumn(
        "reject_reason",
        F.when(F.col("cnpj_completo").isNull() | (F.length("cnpj_completo") != 14), F.lit("bad_key_length")),
    )


def filter_dimension_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code rows with cleaned code and description; rows without a usable code dropped."""
    return filter_dimension_codes(read_table(spark, tables_dir, "code_rows"))
