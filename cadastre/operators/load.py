"""Clean, quarantine, deduplicate and merge registry groups into curated tables.

Each loader takes the raw rows of one snapshot and returns a `Load`:

* ``cleaned`` - every input row of the snapshot, cleaned, with the first
  quarantine reason (NULL when the row is kept);
* ``kept`` / ``rejects`` - the two halves of ``cleaned``;
* ``table`` - the curated rows to merge: one row per key, the last in input
  order (file name as text, then record ordinal) for keyed tables.

All steps are column expressions plus one hash aggregate on the key, so a
hot key is pre-aggregated on the map side instead of landing in one task.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.dates import pad_left, snapshot_date, with_registry_dates
from cadastre.functions.text import (
    empty_to_null,
    nullify_sentinels,
    scrub_control_chars,
    strip_column,
    strip_text,
    with_text_chain,
)
from cadastre.functions.values import parse_comma_decimal
from cadastre.specs import (
    DIMENSIONS,
    EMPRESAS,
    ESTABELECIMENTOS,
    SIMPLES,
    SOCIOS,
    SPEC_BY_TABLE,
)

# Input order of raw rows: file name as text, record ordinal, then a hash of
# the raw record so that two different records sharing an ordinal are ordered
# the same way whichever columns a query keeps.
ORDER_COLUMNS = ("source_file", "row_no", "_tie")


@dataclass
class Load:
    """Result of loading one group of one snapshot."""

    table_name: str
    cleaned: DataFrame
    curated_columns: list[str]
    key: tuple[str, ...]

    @property
    def kept(self) -> DataFrame:
        return self.cleaned.filter(F.col("reject_reason").isNull())

    @property
    def rejects(self) -> DataFrame:
        return self.cleaned.filter(F.col("reject_reason").isNotNull())

    @property
    def table(self) -> DataFrame:
        return self.table_of(self.curated_columns)

    def table_of(self, columns: list[str]) -> DataFrame:
        """Curated rows with only `columns`, pruned before the keep-last aggregate.

        Catalyst cannot prune fields inside the aggregated struct, so a query
        that reads few columns cleans and carries only those.
        """
        kept = self.kept
        if self.key:
            keep = list(dict.fromkeys([*self.key, *ORDER_COLUMNS, *columns]))
            kept = dedupe_keep_last(kept.select(*keep), list(self.key))
        return kept.select(*columns)


def load_time_literal(load_time: _dt.datetime | str) -> Column:
    if isinstance(load_time, str):
        load_time = _dt.datetime.fromisoformat(load_time)
    return F.lit(load_time).cast("timestamp_ntz")


def stamp_lineage(df: DataFrame, load_time: _dt.datetime | str, label_col: str = "snapshot") -> DataFrame:
    """Add snapshot_date (from the snapshot label) and data_carga (the load time)."""
    return df.withColumns({
        "snapshot_date": snapshot_date(label_col),
        "data_carga": load_time_literal(load_time),
    })


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule that holds, else NULL."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def dedupe_keep_last(df: DataFrame, key: list[str], order: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Keep per key the row that comes last by `order`, then by all columns.

    One `max` of a struct that starts with the order columns, so each row is
    carried once and a hot key is collapsed on the map side. The key columns
    stay the grouping columns: a later join on them needs no new shuffle, and
    a filter on them reaches the scan. NULL keys form one group.
    """
    cols = df.columns
    order = [c for c in order if c in cols]
    rest = [c for c in cols if c not in order and c not in key]
    last = df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return last.select(*[F.col(c) if c in key else F.col(f"_last.{c}") for c in cols if c != "_tie"])


def _for_snapshot(raw: DataFrame, label: str | None) -> DataFrame:
    return raw if label is None else raw.filter(F.col("snapshot") == label)


def _meta() -> list[Column]:
    return [F.col("snapshot"), F.col("source_file"), F.col("row_no")]


def _tie(columns) -> Column:
    return F.xxhash64(*[F.col(c) for c in columns]).alias("_tie")


def _wanted(all_columns, columns, always=()) -> list[str]:
    """The raw columns to clean: all of them, or those asked for plus the ones rules need."""
    if columns is None:
        return list(all_columns)
    keep = set(columns) | set(always)
    return [c for c in all_columns if c in keep]


def _stripped(raw: DataFrame, label: str | None, columns, all_columns=None) -> DataFrame:
    """Rows of one snapshot with the given raw columns stripped once, plus the missing-key flag.

    The tie-break hash covers every raw column of the layout, so it does not
    depend on which columns a query keeps.
    """
    all_columns = list(all_columns or columns)
    rows = _for_snapshot(raw, label).select(
        *_meta(), _tie(all_columns), *[strip_column(c).alias(c) for c in columns]
    )
    if "cnpj_basico" in columns:
        k = F.col("cnpj_basico")
        rows = rows.withColumn("_missing_key", k.isNull() | (k == ""))
    return rows


def _finish(cleaned: DataFrame, reason: Column, load_time) -> DataFrame:
    out = cleaned.withColumn("reject_reason", reason)
    if "_missing_key" in out.columns:
        out = out.drop("_missing_key")
    return stamp_lineage(out, load_time)


def clean_companies(raw: DataFrame, label: str | None, load_time, columns: list[str] | None = None) -> Load:
    spec = EMPRESAS
    w = spec.widths
    required = ("cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel")
    cols = _wanted(spec.raw_columns, columns, required)
    rows = _stripped(raw, label, cols, spec.raw_columns)
    fixes = {"cnpj_basico": F.substring(pad_left(F.col("cnpj_basico"), 8), 1, 8)}
    if "capital_social" in cols:
        fixes["capital_social"] = parse_comma_decimal("capital_social")
    rows = rows.withColumns(fixes)
    texts = {c: w[c] for c in ("razao_social", "natureza_juridica", "qualificacao_responsavel",
                               "porte_empresa", "ente_federativo_responsavel") if c in cols}
    rows = with_text_chain(rows, texts, first_sentinel_step=False, already_stripped=True)
    reason = first_reason(
        (F.col("_missing_key"), "missing_key"),
        (
            F.col("razao_social").isNull() | F.col("natureza_juridica").isNull()
            | F.col("qualificacao_responsavel").isNull(),
            "missing_required",
        ),
    )
    cleaned = _finish(rows, reason, load_time)
    return Load("empresas", cleaned, cols + ["snapshot_date", "data_carga"], spec.key)


ESTABLISHMENT_COLUMNS = ["cnpj_completo", *ESTABELECIMENTOS.raw_columns, "snapshot_date", "data_carga"]


def clean_establishments(raw: DataFrame, label: str | None, load_time, columns: list[str] | None = None) -> Load:
    spec = ESTABELECIMENTOS
    key_parts = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    cols = _wanted(spec.raw_columns, columns, key_parts)
    rows = _stripped(raw, label, cols, spec.raw_columns)
    rows = rows.withColumns({c: pad_left(F.col(c), spec.widths[c]) for c in key_parts})
    rows = rows.withColumn("cnpj_completo", F.concat(*[F.col(c) for c in key_parts]))
    dates = [c for c in spec.dates if c in cols]
    if dates:
        rows = with_registry_dates(rows, dates, already_stripped=True)
    texts = {c: spec.widths[c] for c in cols if c not in key_parts and c not in spec.dates}
    if texts:
        rows = with_text_chain(rows, texts, already_stripped=True)
    reason = first_reason(
        (F.col("_missing_key"), "missing_key"),
        (F.col("cnpj_completo").isNull() | (F.length("cnpj_completo") != 14), "bad_key_length"),
    )
    cleaned = _finish(rows, reason, load_time)
    curated = [c for c in ESTABLISHMENT_COLUMNS if c in cols or c in ("cnpj_completo", "snapshot_date", "data_carga")]
    return Load("estabelecimentos", cleaned, curated, spec.key)


def clean_tax_elections(raw: DataFrame, label: str | None, load_time, columns: list[str] | None = None) -> Load:
    spec = SIMPLES
    cols = _wanted(spec.raw_columns, columns, ("cnpj_basico", "opcao_pelo_simples", "opcao_mei"))
    rows = _stripped(raw, label, cols, spec.raw_columns)
    rows = rows.withColumn("cnpj_basico", pad_left(F.col("cnpj_basico"), 8))
    dates = [c for c in spec.dates if c in cols]
    if dates:
        rows = with_registry_dates(rows, dates, already_stripped=True)
    flags = ("opcao_pelo_simples", "opcao_mei")
    rows = rows.withColumns({c: nullify_sentinels(c) for c in flags})
    rows = rows.withColumns({c: scrub_control_chars(c) for c in flags})
    rows = rows.withColumns({c: empty_to_null(c) for c in flags})
    reason = first_reason(
        (F.col("_missing_key"), "missing_key"),
        (
            (F.length("cnpj_basico") > 8) | (F.length("opcao_pelo_simples") > 1)
            | (F.length("opcao_mei") > 1),
            "too_long",
        ),
    )
    cleaned = _finish(rows, reason, load_time)
    return Load("simples", cleaned, cols + ["snapshot_date", "data_carga"], spec.key)


PARTNER_COLUMNS = ["id_socio", *SOCIOS.raw_columns, "snapshot_date", "data_carga"]


def clean_partners(raw: DataFrame, label: str | None, load_time) -> Load:
    spec = SOCIOS
    rows = _stripped(raw, label, spec.raw_columns)
    rows = rows.withColumn("cnpj_basico", F.substring(pad_left(F.col("cnpj_basico"), 8), 1, 8))
    rows = with_registry_dates(rows, spec.dates, already_stripped=True)
    texts = {c: spec.widths[c] for c in spec.raw_columns if c != "cnpj_basico" and c not in spec.dates}
    rows = with_text_chain(rows, texts, already_stripped=True)
    rows = rows.withColumn("nome_socio_razao_social", F.coalesce(F.col("nome_socio_razao_social"), F.lit("")))
    reason = first_reason(
        (F.col("_missing_key"), "missing_key"),
        (F.col("identificador_socio").isNull() | F.col("qualificacao_socio").isNull(), "missing_required"),
    )
    cleaned = _finish(rows, reason, load_time)
    return Load("socios", cleaned, list(spec.raw_columns) + ["snapshot_date", "data_carga"], ())


DIMENSION_COLUMNS = ["table_name", "codigo", "descricao", "snapshot_date", "data_carga"]
_DIM_FILE_PATTERN = "^(" + "|".join(s.group for s in DIMENSIONS) + r")\.zip$"


def dimension_table_name(source_file: Column | str) -> Column:
    """Code table named by a code archive, e.g. Cnaes.zip -> cnaes; else NULL."""
    g = F.regexp_extract(source_file if isinstance(source_file, Column) else F.col(source_file), _DIM_FILE_PATTERN, 1)
    return F.when(g != "", F.lower(g))


def filter_dimension_codes(code_rows: DataFrame) -> DataFrame:
    """Strip code and description, turn sentinels into NULL, drop rows without a code."""
    return (
        code_rows.select(
            *_meta(),
            nullify_sentinels(strip_text("codigo")).alias("codigo"),
            nullify_sentinels(strip_text("descricao")).alias("descricao"),
        )
        .filter(F.col("codigo").isNotNull())
    )


def _code_width(table_name: Column) -> Column:
    expr = None
    for s in DIMENSIONS:
        w = s.widths["codigo"]
        expr = F.when(table_name == s.table, F.lit(w)) if expr is None else expr.when(table_name == s.table, F.lit(w))
    return expr


def clean_dimensions(code_rows: DataFrame, label: str | None, load_time) -> Load:
    """Code rows of one snapshot: usable codes, too-long rows quarantined."""
    rows = _for_snapshot(code_rows, label).withColumn("table_name", dimension_table_name("source_file"))
    rows = rows.filter(F.col("table_name").isNotNull())
    codigo = strip_text("codigo")
    desc = strip_text("descricao")
    desc_clean = strip_text(scrub_control_chars(F.coalesce(nullify_sentinels(desc), F.lit(""))))
    cleaned = rows.select(
        *_meta(),
        _tie(["codigo", "descricao"]),
        "table_name",
        codigo.alias("codigo"),
        desc_clean.alias("descricao"),
        F.length(desc).alias("_desc_len"),
    ).filter(nullify_sentinels(F.col("codigo")).isNotNull())
    reason = first_reason(
        ((F.length("codigo") > _code_width(F.col("table_name"))) | (F.col("_desc_len") > 255), "too_long"),
    )
    cleaned = stamp_lineage(cleaned.withColumn("reject_reason", reason).drop("_desc_len"), load_time)
    return Load("dimensoes", cleaned, DIMENSION_COLUMNS, ("table_name", "codigo"))
