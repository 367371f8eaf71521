"""Loads into a durable store: failures, resumed loads, counts, quarantine and statistics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadastre.plans.store import CuratedStore
from cadastre.plans.sync import GROUP_LOADS, Loader
from cadastre.session import new_work_dir
from cadastre.specs import SPEC_BY_TABLE

LOAD_TIME = dt.datetime(2026, 1, 1)
NAMES = {"Empresas0.zip": "OLD", "Empresas1.zip": "NEW"}


def raw_tables(spark, companies, broken=None):
    """Made-up company rows as (file, ordinal, key, name); reading the broken file raises an error."""
    tables = {}
    for table, raw_name, _, _ in GROUP_LOADS.values():
        columns = ["codigo", "descricao"] if raw_name == "code_rows" else SPEC_BY_TABLE[table].raw_columns
        schema = "snapshot string, source_file string, row_no bigint, " + ", ".join(f"{c} string" for c in columns)
        rows = []
        if raw_name == "company_rows":
            rows = [("2025-12", f, n, key, name, "2062", "49", "1,00", "01", None) for f, n, key, name in companies]
        tables[raw_name] = spark.createDataFrame(rows, schema)
    if broken:
        name = F.when(F.col("source_file") == broken, F.raise_error(F.lit("unreadable"))).otherwise(F.col("razao_social"))
        tables["company_rows"] = tables["company_rows"].withColumn("razao_social", name.cast("string"))
    return tables


def companies(store):
    return sorted((r["cnpj_basico"], r["razao_social"]) for r in store.read("empresas").collect())


@pytest.mark.parametrize("broken", NAMES)
def test_failed_load_and_resume_equal_one_load(spark, broken):
    rows = [(file, 1, "1", name) for file, name in NAMES.items()] + [(file, 2, name, name) for file, name in NAMES.items()]
    rows.append((broken, 3, None, "no key"))
    root = new_work_dir(spark, "resume-test")
    first = Loader(spark, raw_tables(spark, rows, broken), CuratedStore(spark, root), LOAD_TIME).sync("2025-12")
    assert {f.name: f.status for f in first.files} == {f: "FALHA" if f == broken else "SUCESSO" for f in NAMES}

    store = CuratedStore(spark, root)  # as another process would open it
    assert len(companies(store)) == 2 and store.runs().first()["status"] == "FALHA"
    second = Loader(spark, raw_tables(spark, rows), store, LOAD_TIME).sync("2025-12")
    assert second.success and {f.name for f in second.files if not f.skipped} == {broken}
    assert companies(store) == [("00000001", "NEW"), ("00000NEW", "NEW"), ("00000OLD", "OLD")]
    assert [r["source_file"] for r in store.quarantined("empresas").collect()] == [broken]

    versions = dict(store.versions)
    third = Loader(spark, raw_tables(spark, rows), CuratedStore(spark, root), LOAD_TIME).sync("2025-12")
    assert all(f.skipped for f in third.files) and CuratedStore(spark, root).versions == versions


def test_counts_statistics_and_mended_rejects(spark):
    root = new_work_dir(spark, "counts-test")
    store = CuratedStore(spark, root)
    rows = [("Empresas0.zip", 1, "1", "A"), ("Empresas0.zip", 2, " ", "B")]
    first = Loader(spark, raw_tables(spark, rows), store, LOAD_TIME).sync("2025-12")
    assert first.merged["empresas"] == {"inserted": 1, "updated": 0} and store.quarantined("empresas").count() == 1
    rows[1] = ("Empresas0.zip", 2, "2", "B")
    second = Loader(spark, raw_tables(spark, rows), store, LOAD_TIME).sync("2025-12", force=True)
    assert second.merged["empresas"] == {"inserted": 1, "updated": 1} and store.quarantined("empresas").count() == 0
    described = spark.sql("DESCRIBE TABLE EXTENDED curated_empresas").filter("col_name = 'Statistics'").first()
    assert "2 rows" in described["data_type"]
