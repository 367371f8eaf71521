"""The denormalised company view and the reports read from it.

One row per establishment: its company and tax options joined on the
company key (two shuffle joins that share the establishment side's
partitioning), six code descriptions from broadcast code tables, the
formatted key and the decoded labels.  Only the joins needed for the
requested columns are added, since Spark does not drop unused left joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.values import format_full_key, porte_label, situacao_label, tipo_unidade_label
from cadastre.operators.joins import fits_broadcast, join_small
from cadastre.operators.load import ESTABLISHMENT_COLUMNS
from cadastre.specs import SITUACAO_LABELS, TIPO_UNIDADE_LABELS, TIPO_UNIDADE_UNKNOWN

COMPANY_COLUMNS = [
    "razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social",
    "porte_empresa", "ente_federativo_responsavel",
]
TAX_COLUMNS = [
    "opcao_pelo_simples", "data_opcao_simples", "data_exclusao_simples", "opcao_mei",
    "data_opcao_mei", "data_exclusao_mei",
]
# (view column, code table, source column, joined through the company)
DESCRIPTIONS = [
    ("natureza_juridica_descricao", "naturezas", "natureza_juridica", True),
    ("qualificacao_responsavel_descricao", "qualificacoes", "qualificacao_responsavel", True),
    ("motivo_situacao_cadastral_descricao", "motivos", "motivo_situacao_cadastral", False),
    ("cnae_fiscal_descricao", "cnaes", "cnae_fiscal", False),
    ("municipio_descricao", "municipios", "municipio", False),
    ("pais_descricao", "paises", "pais", False),
]
DERIVED = ["cnpj_formatado", "porte_empresa_descricao", "tipo_unidade", "situacao_cadastral_descricao"]
VIEW_COLUMNS = (
    ESTABLISHMENT_COLUMNS + COMPANY_COLUMNS + TAX_COLUMNS + [d[0] for d in DESCRIPTIONS] + DERIVED
)


def view_needs(columns: list[str] | None = None) -> dict[str, list[str]]:
    """Columns each curated table must supply for the requested view columns."""
    wanted = list(VIEW_COLUMNS) if columns is None else list(columns)
    need = set(wanted)
    if "cnpj_formatado" in need:
        need.add("cnpj_completo")
    if "situacao_cadastral_descricao" in need:
        need.add("situacao_cadastral")
    if "tipo_unidade" in need:
        need.add("identificador_matriz_filial")
    if "porte_empresa_descricao" in need:
        need.add("porte_empresa")
    for col_name, _, src, _ in DESCRIPTIONS:
        if col_name in need:
            need.add(src)
    company = [c for c in COMPANY_COLUMNS if c in need]
    tax = [c for c in TAX_COLUMNS if c in need]
    if company or tax:
        need.add("cnpj_basico")
    return {
        "wanted": wanted,
        "establishments": [c for c in ESTABLISHMENT_COLUMNS if c in need],
        "companies": ["cnpj_basico", *company] if company else [],
        "tax_options": ["cnpj_basico", *tax] if tax else [],
        "descriptions": [d[0] for d in DESCRIPTIONS if d[0] in need],
    }


def company_view(
    establishments: DataFrame,
    companies: DataFrame,
    tax_options: DataFrame,
    dimensions: DataFrame,
    columns: list[str] | None = None,
) -> DataFrame:
    """Left-join the curated tables into the view; row count equals the establishments'.

    `dimensions` holds all code tables as (table_name, codigo, descricao).
    `columns` limits the output, and with it the joins, to what a query reads.
    """
    needs = view_needs(columns)
    v = establishments.select(*needs["establishments"])
    if needs["companies"]:
        v = v.join(companies.select(*needs["companies"]), on="cnpj_basico", how="left")
    if needs["tax_options"]:
        v = v.join(tax_options.select(*needs["tax_options"]), on="cnpj_basico", how="left")

    wanted_dims = [d for d in DESCRIPTIONS if d[0] in needs["descriptions"]]
    if wanted_dims:
        # The code tables feed six joins; keep the deduplicated rows once when
        # they are small enough to broadcast instead of rebuilding them per join.
        codes = dimensions.select("table_name", "codigo", "descricao").cache()
        small = fits_broadcast(codes)
        if not small:
            codes.unpersist()
        for col_name, table, src, _ in wanted_dims:
            dim = codes.filter(F.col("table_name") == table).select(
                F.col("codigo").alias(f"_{col_name}_code"), F.col("descricao").alias(col_name)
            )
            v = join_small(v, dim, on=F.col(src) == F.col(f"_{col_name}_code"), how="left", small=small)
            v = v.drop(f"_{col_name}_code")

    derived = {}
    if "cnpj_completo" in v.columns:
        derived["cnpj_formatado"] = format_full_key("cnpj_completo")
    if "situacao_cadastral" in v.columns:
        derived["situacao_cadastral_descricao"] = situacao_label("situacao_cadastral")
    if "identificador_matriz_filial" in v.columns:
        derived["tipo_unidade"] = tipo_unidade_label("identificador_matriz_filial")
    if "porte_empresa" in v.columns:
        derived["porte_empresa_descricao"] = porte_label("porte_empresa")
    v = v.withColumns(derived)
    return v.select(*needs["wanted"])


def count_by_status(view: DataFrame) -> DataFrame:
    """Establishments per decoded registration status, largest first."""
    return (
        view.groupBy("situacao_cadastral_descricao")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("situacao_cadastral_descricao"))
    )


COUNT_BY_STATUS_COLUMNS = ["situacao_cadastral_descricao"]


def view_quality_report(view: DataFrame, state: str = "SP") -> DataFrame:
    """One row of integrity counts over the view."""
    key, mask = F.col("cnpj_completo"), F.col("cnpj_formatado")
    name = F.col("razao_social")
    return view.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(key.isNotNull() & (F.length(key) != 14)).alias("bad_key_length"),
        F.count_if(mask.isNotNull() & ~mask.rlike(r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}$")).alias("bad_mask"),
        F.count_if(F.col("situacao_cadastral").isNotNull() & F.col("situacao_cadastral_descricao").isNull()).alias("missing_status_label"),
        F.count_if(name.isNull() | (name == "")).alias("missing_name"),
        F.count_if(F.col("snapshot_date").isNull()).alias("missing_snapshot_date"),
        F.count_if(F.col("uf") == state).alias("rows_in_state"),
        F.count_if(F.col("opcao_pelo_simples").isNull()).alias("no_tax_option"),
    )


QUALITY_REPORT_COLUMNS = [
    "cnpj_completo", "cnpj_formatado", "situacao_cadastral", "situacao_cadastral_descricao",
    "razao_social", "snapshot_date", "uf", "opcao_pelo_simples",
]


def unknown_codes(view: DataFrame) -> DataFrame:
    """Distinct status and unit-type values outside their allowed sets."""
    status = (
        view.select(F.lit("situacao_cadastral").alias("column_name"), F.col("situacao_cadastral").alias("value"))
        .filter(F.col("value").isNotNull() & ~F.col("value").isin(*SITUACAO_LABELS))
    )
    unit = (
        view.select(F.lit("tipo_unidade").alias("column_name"), F.col("tipo_unidade").alias("value"))
        .filter(F.col("value").isNotNull() & ~F.col("value").isin(*TIPO_UNIDADE_LABELS.values(), TIPO_UNIDADE_UNKNOWN))
    )
    return status.unionByName(unit).distinct()


UNKNOWN_CODES_COLUMNS = ["situacao_cadastral", "tipo_unidade"]


def search_companies(view: DataFrame, state: str = "SP", activity_prefix: str = "62", limit: int = 100) -> DataFrame:
    """Active establishments of a state by activity-code prefix, first `limit` by key."""
    return (
        view.filter(
            (F.col("situacao_cadastral") == "02") & (F.col("uf") == state)
            & F.col("cnae_fiscal").startswith(activity_prefix)
        )
        .orderBy("cnpj_completo")
        .limit(limit)
        .select("cnpj_formatado", "razao_social", "municipio_descricao", "cnae_fiscal_descricao")
    )


SEARCH_COLUMNS = [
    "cnpj_completo", "situacao_cadastral", "uf", "cnae_fiscal", "cnpj_formatado", "razao_social",
    "municipio_descricao", "cnae_fiscal_descricao",
]


def lookup_company(view: DataFrame, key: str) -> DataFrame:
    """The view row of one full key, compared exactly."""
    return view.filter(F.col("cnpj_completo") == key).select(
        "cnpj_completo", "cnpj_formatado", "razao_social", "situacao_cadastral_descricao", "municipio_descricao"
    )


LOOKUP_COLUMNS = [
    "cnpj_completo", "cnpj_formatado", "razao_social", "situacao_cadastral_descricao", "municipio_descricao",
]
