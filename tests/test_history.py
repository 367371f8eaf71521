"""Openings and closures against SQL, and the history against each snapshot's own load."""

import os
from collections import Counter
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from cadastre.jobs import history, loads
from cadastre.operators.history import establishment_history, partners_at_entry
from cadastre.tables import DEFAULT_LOAD_TIME, read_table


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_demography_matches_sql(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW establishment_rows AS SELECT * FROM '{folder}/establishment_rows.parquet'")
    expected = Counter(con.execute(history.BUSINESS_DEMOGRAPHY_SQL).fetchall())
    assert Counter(map(tuple, history.business_demography_job(spark, folder).collect())) == expected


def test_versions_valid_at_a_snapshot_are_its_establishments(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    versions = history.establishment_history_job(spark, folder).cache()
    for label in ("2025-10", "2025-11", "2025-12"):
        day = F.lit(f"{label}-01").cast("date")
        valid = versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        loaded = loads.load_establishments_job(spark, folder, label).drop("snapshot_date", "data_carga")
        assert Counter(valid.select(loaded.columns).collect()) == Counter(loaded.collect())
    versions.unpersist()


def test_a_version_ends_when_the_key_changes_or_leaves(spark, data_dir):
    row = read_table(spark, os.path.join(data_dir, "sf0.001"), "establishment_rows").where("length(cnpj_basico) = 8").limit(1)
    # made-up dumps: the key stays, changes its number, leaves and comes back
    dumps = [("2025-01", "A", "1"), ("2025-02", "A", "1"), ("2025-03", "A", "2"), ("2025-04", "B", "1"), ("2025-05", "A", "2")]
    wanted = spark.createDataFrame(dumps, "snapshot string, who string, numero string")
    keys = F.when(F.col("who") == "A", "00000001").otherwise("00000002")
    made = row.drop("snapshot", "numero", "cnpj_ordem", "cnpj_dv").crossJoin(wanted).withColumns(
        {"cnpj_basico": keys, "cnpj_ordem": F.lit("0001"), "cnpj_dv": F.lit("00")}
    )
    got = establishment_history(made.select(row.columns), DEFAULT_LOAD_TIME).orderBy("cnpj_basico", "valid_from").collect()
    assert [(r.cnpj_basico[-1], r.numero, r.valid_from.month, r.valid_to and r.valid_to.month, r.end_reason) for r in got] == [
        ("1", "1", 1, 3, "changed"), ("1", "2", 3, 4, "left"), ("1", "2", 5, None, None), ("2", "1", 4, 5, "left"),
    ]


def test_partners_meet_the_head_office_of_their_entry(spark):
    """Made-up versions and partners, with entries on the first and last day of a version."""
    day = lambda month, number=1: date(2025, month, number)
    versions = [
        ("1", "1A", "1", day(2), day(4), "SP"), ("1", "1A", "1", day(4), day(5), "RJ"), ("1", "1A", "1", day(7), None, "MG"),
        ("1", "1B", "2", day(1), None, "branch"), ("2", "2A", "1", day(2), None, "SP"), ("2", "2C", "1", day(2), None, "BA"),
    ]
    columns = "cnpj_basico string, cnpj_completo string, identificador_matriz_filial string, valid_from date, valid_to date, uf string"
    known = spark.createDataFrame(versions, columns).withColumns(dict.fromkeys(("situacao_cadastral", "cnae_fiscal", "municipio"), F.lit("x")))
    entries = [
        ("1", day(1, 31), "SP", "earliest"), ("1", day(2), "SP", "valid"), ("1", day(3, 31), "SP", "valid"), ("1", day(4), "RJ", "valid"),
        ("1", day(5), None, None), ("1", day(7), "MG", "valid"), ("1", day(7), "MG", "valid"), ("1", None, None, None),
        ("2", day(3), "BA", "valid"), ("3", day(3), None, None), (None, day(3), None, None),
    ]
    partners = spark.createDataFrame([e[:2] for e in entries], "cnpj_basico string, data_entrada_sociedade date")
    got = partners_at_entry(partners, known).select("cnpj_basico", "data_entrada_sociedade", "uf", "basis").collect()
    assert Counter(map(tuple, got)) == Counter(entries)
    assert partners_at_entry(partners, known.limit(0)).where("basis is null").count() == len(entries)


def test_partners_at_entry_equal_a_search_of_all_versions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    offices = {}
    for v in history.establishment_history_job(spark, folder).where("identificador_matriz_filial = '1'").collect():
        offices.setdefault(v.cnpj_basico, []).append((v.valid_from, v.cnpj_completo, v.valid_to))
    rows = history.partners_at_entry_job(spark, folder).collect()
    partners = read_table(spark, folder, "partner_rows").where("snapshot = '2025-12'").count()
    assert 0 < len(rows) <= partners and {"valid", "earliest"} & {r.basis for r in rows}
    for r in rows:
        entry, own = r.data_entrada_sociedade, sorted(offices.get(r.cnpj_basico, []), key=lambda v: v[:2])
        valid = [v for v in own if entry and v[0] <= entry and (v[2] is None or v[2] > entry)]
        want = own[0] if own and entry and entry < own[0][0] else valid[-1] if valid else (None, None, None)
        assert (r.valid_from, r.cnpj_completo, r.valid_to) == want


def test_versions_are_not_moved_to_their_dump(spark, data_dir):
    versions = establishment_history(read_table(spark, os.path.join(data_dir, "sf0.001"), "establishment_rows"), DEFAULT_LOAD_TIME)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in versions._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
