"""Reading the raw input tables and the curated tables of one snapshot."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession

from cadastre.operators.load import (
    clean_companies,
    clean_dimensions,
    clean_establishments,
    clean_partners,
    clean_tax_elections,
)
from cadastre.session import set_limits

# Fixed load time used when a job is not given one; a job never reads the clock.
DEFAULT_LOAD_TIME = _dt.datetime(2026, 1, 1, 0, 0, 0)
DEFAULT_SNAPSHOT = "2025-12"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as `<tables_dir>/<name>.parquet`."""
    set_limits(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Curated:
    """The curated tables of one snapshot loaded into empty targets."""

    def __init__(self, spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                 load_time=DEFAULT_LOAD_TIME):
        self.spark, self.dir, self.label, self.load_time = spark, tables_dir, label, load_time

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def companies(self):
        return clean_companies(self.raw("company_rows"), self.label, self.load_time)

    @property
    def establishments(self):
        return clean_establishments(self.raw("establishment_rows"), self.label, self.load_time)

    @property
    def tax_options(self):
        return clean_tax_elections(self.raw("tax_option_rows"), self.label, self.load_time)

    @property
    def partners(self):
        return clean_partners(self.raw("partner_rows"), self.label, self.load_time)

    @property
    def dimensions(self):
        return clean_dimensions(self.raw("code_rows"), self.label, self.load_time)

    def view(self, columns: list[str] | None = None) -> DataFrame:
        """The company view of this snapshot, built from only the columns it needs."""
        from cadastre.operators.view import company_view, view_needs

        needs = view_needs(columns)
        pruned = columns is not None
        empty = self.spark.createDataFrame([], "cnpj_basico string")
        companies = tax = empty
        if needs["companies"]:
            load = clean_companies(self.raw("company_rows"), self.label, self.load_time,
                                   needs["companies"] if pruned else None)
            companies = load.table_of(needs["companies"])
        if needs["tax_options"]:
            load = clean_tax_elections(self.raw("tax_option_rows"), self.label, self.load_time,
                                       needs["tax_options"] if pruned else None)
            tax = load.table_of(needs["tax_options"])
        dims = self.dimensions.table_of(["table_name", "codigo", "descricao"]) if needs["descriptions"] else None
        est_load = clean_establishments(self.raw("establishment_rows"), self.label, self.load_time,
                                        needs["establishments"] if pruned else None)
        return company_view(
            est_load.table_of(needs["establishments"]), companies, tax, dims, columns=columns,
        )
