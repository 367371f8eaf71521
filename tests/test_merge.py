"""Keep-last, upserts, partner replacement and surrogate ids, against brute force."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadastre.operators import merge
from cadastre.operators.load import dedupe_keep_last
from cadastre.operators.merge import assign_partner_ids, replace_partners, upsert, upsert_counts
from cadastre.plans import sync
from cadastre.plans.store import CuratedStore


def test_dedupe_keep_last_matches_brute_force(spark):
    rows = [
        ("a", "F10.zip", 1, "x"), ("a", "F2.zip", 1, "y"), ("a", "F10.zip", 5, "z"), ("b", "F1.zip", 3, "w"),
        (None, "F1.zip", 1, "n1"), (None, "F1.zip", 2, "n2"), ("b", "F1.zip", 3, "w"),
    ]
    df = spark.createDataFrame(rows, "k string, source_file string, row_no bigint, v string")

    def key(r):
        return (r[0] is not None, r[0] or "", r[1:])

    got = sorted((tuple(r) for r in dedupe_keep_last(df, ["k"]).select("k", "source_file", "row_no", "v").collect()), key=key)
    best = {}
    for r in rows:
        if r[0] not in best or (r[1], r[2], r[3]) > (best[r[0]][1], best[r[0]][2], best[r[0]][3]):
            best[r[0]] = r
    assert got == sorted(best.values(), key=key)


def test_dedupe_hot_key_is_partial(spark):
    df = spark.range(5000).select(F.lit("hot").alias("k"), F.lit("F.zip").alias("source_file"),
                                  F.col("id").alias("row_no"))
    out = dedupe_keep_last(df, ["k"])
    assert out.collect()[0]["row_no"] == 4999
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max(" in plan


def test_upsert_and_counts(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    batch = spark.createDataFrame([(2, None), (3, "z")], "k int, v string")
    merged = sorted(tuple(r) for r in upsert(target, batch, ["k"]).collect())
    assert merged == [(1, "x"), (2, None), (3, "z")]
    again = sorted(tuple(r) for r in upsert(upsert(target, batch, ["k"]), batch, ["k"]).collect())
    assert again == merged
    counts = upsert_counts(target, batch, ["k"]).collect()[0]
    assert (counts["inserted"], counts["updated"]) == (1, 1)


def test_replace_partners_keeps_other_snapshots(spark):
    schema = "id_socio bigint, snapshot_date string, cnpj_basico string, nome string"
    target = spark.createDataFrame([(1, "2025-11", "A", "old"), (2, "2025-12", "A", "gone"), (3, "2025-12", "B", "kept")], schema)
    batch = spark.createDataFrame([(10, "2025-12", "A", "p1"), (11, "2025-12", "A", "p1")], schema)
    got = sorted(tuple(r) for r in replace_partners(target, batch).collect())
    assert got == [(1, "2025-11", "A", "old"), (3, "2025-12", "B", "kept"), (10, "2025-12", "A", "p1"), (11, "2025-12", "A", "p1")]


def test_assign_partner_ids(spark):
    rows = [("S2.zip", 1, "a"), ("S10.zip", 2, "b"), ("S10.zip", 1, "c"), ("S10.zip", 1, "c")]
    df = spark.createDataFrame(rows, "source_file string, row_no bigint, v string").repartition(3)
    got = assign_partner_ids(df, 41).collect()
    ids = [r["id_socio"] for r in got]
    assert len(set(ids)) == len(rows) and min(ids) > 41
    ordered = sorted(got, key=lambda r: (r["source_file"], r["row_no"], r["v"]))
    assert [r["id_socio"] for r in ordered] == sorted(ids)


def test_keep_last_filters_at_the_scan_and_keeps_its_partitioning(spark, tmp_path):
    spark.range(1000).selectExpr("cast(id % 7 as string) k", "'F.zip' source_file", "id row_no", "'x' v").write.parquet(f"{tmp_path}/t")
    last = dedupe_keep_last(spark.read.parquet(f"{tmp_path}/t"), ["k"])
    plan = last.filter("k = '3'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(k,3)" in plan
    joined = last.hint("merge").join(last.select("k", F.col("v").alias("w")), "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one per side, for the aggregate and the join alike


@pytest.mark.parametrize("limit", [0, 10, 1000])
def test_upsert_moves_whole_rows_only_when_many_keys_are_absent(spark, monkeypatch, limit):
    monkeypatch.setattr(merge, "SENT_KEYS", limit)
    old = [(str(i), "old") for i in range(100)] + [(None, "old"), ("gone", "old"), ("gone", "old")]
    new = [(str(i), "new") for i in range(120)] + [(None, "new")]
    out = upsert(spark.createDataFrame(old, "k string, v string"), spark.createDataFrame(new, "k string, v string"), ["k"])
    assert Counter(map(tuple, out.collect())) == Counter(old[100:] + new)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert ("Join LeftSemi" in plan) == (limit == 10)


@pytest.mark.parametrize("limit", [0, 1000])
def test_last_rows_of_stored_rows_equal_keep_last(spark, monkeypatch, tmp_path, limit):
    monkeypatch.setattr(sync, "SENT_KEYS", limit)
    rows = [(str(i), "F.zip", i, 7, "x") for i in range(50)] + [("3", "F.zip", 99, 7, "last"), (None, "F.zip", 1, 7, "a")]
    rows += [(None, "F.zip", 2, 7, "b"), ("5", "F.zip", 5, 7, "x")]  # NULL keys are one group; a row may be there twice
    df = spark.createDataFrame(rows, "k string, source_file string, row_no bigint, _tie bigint, v string")
    loader = sync.Loader(spark, {}, CuratedStore(spark, str(tmp_path)), None)
    got = loader._last_rows("t", df, ["k"])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, dedupe_keep_last(df, ["k"]).collect()))
    assert got.count() == 51
