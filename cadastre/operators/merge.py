"""Merges of a cleaned batch into a curated table.

Parquet has no MERGE, so each merge produces the next version of the
table as a new DataFrame: an anti join on the key plus a union. Writing
that result to a fresh folder (never over its own input) is the caller's
job, see `cadastre.plans.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.operators.joins import fits_broadcast

# Most keys that are sent to every task, so that the rows with them are found where they lie.
SENT_KEYS = 1_000_000


def upsert(target: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame:
    """New keys inserted, matched keys fully overwritten (NULLs included), absent keys kept.

    Dates are not compared: the batch always wins for the keys it carries.
    """
    if target is None:
        return batch
    return _absent(target, batch.select(*key), key).unionByName(batch.select(*target.columns))


def with_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of `df` with one of the few `keys` (`left_semi`) or without (`left_anti`); NULL is a key like any other."""
    same = [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns]
    return df.join(F.broadcast(keys.select(*[F.col(name).alias(f"_key_{name}") for name in keys.columns])), same, how)


def _absent(target: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Target rows whose key is not among `keys`.

    A dump carries nearly every key of the one before, so the absent keys are few. They are found
    from the key columns alone, and whole rows are only moved if there are many keys of both kinds.
    """
    if fits_broadcast(keys, SENT_KEYS):
        return target.join(F.broadcast(keys), on=key, how="left_anti").select(*target.columns)
    absent = target.select(*key).join(keys, on=key, how="left_anti")
    if fits_broadcast(absent, SENT_KEYS):
        return with_keys(target, absent, "left_semi")
    return target.join(keys, on=key, how="left_anti").select(*target.columns)


def upsert_counts(target: DataFrame | None, batch: DataFrame, key: list[str], by: list[str] | None = None) -> DataFrame:
    """Batch keys inserted (new) and updated (already in the target): one row, or one per value of `by`."""
    if target is None:
        batch = batch.withColumn("_present", F.lit(None).cast("boolean"))
    else:  # keys are unique in both sides, so a left join does not fan out
        batch = batch.join(target.select(*key, F.lit(True).alias("_present")), on=key, how="left")
    return batch.groupBy(*(by or [])).agg(
        F.count_if(F.col("_present").isNull()).alias("inserted"),
        F.count_if(F.col("_present").isNotNull()).alias("updated"),
    )


def assign_partner_ids(batch: DataFrame, current_max: int) -> DataFrame:
    """Add id_socio: unique, above `current_max`, growing with (source_file, row_no).

    The batch is range-partitioned by its input order and numbered with
    `monotonically_increasing_id`, which grows across and within ordered
    partitions; no global window funnels the batch through one task.
    Ids are unique but not contiguous.
    """
    order = ["source_file", "row_no"] + [c for c in batch.columns if c not in ("source_file", "row_no")]
    ordered = batch.orderBy(*order)
    return ordered.withColumn("id_socio", F.monotonically_increasing_id() + F.lit(current_max + 1))


def replace_partners(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Within each snapshot of the batch, its companies' earlier partner rows are replaced.

    Rows of other snapshots, and of companies absent from the batch, stay.
    Every batch row is inserted, repeated rows included. A new snapshot replaces
    nothing, which the key columns alone show, so whole rows are seldom moved.
    """
    if target is None:
        return batch
    key = ["snapshot_date", "cnpj_basico"]
    replaced = target.select(*key).join(batch.select(*key), on=key, how="left_semi").distinct()
    if fits_broadcast(replaced, SENT_KEYS):
        replaced = F.broadcast(replaced)
    kept = target.join(replaced, on=key, how="left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))
