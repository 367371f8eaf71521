"""Stores of curated tables, filled from the raw tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastre.plans.store import CuratedStore
from cadastre.plans.sync import GROUP_LOADS, Loader
from cadastre.session import new_work_dir
from cadastre.specs import ROW_TABLES
from cadastre.tables import DEFAULT_LOAD_TIME, read_table


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in [*ROW_TABLES, "code_rows"]}


def new_loader(spark: SparkSession, tables_dir: str, load_time, with_ledger: bool, purpose: str,
               store_root: str | None = None) -> Loader:
    """A loader of the given raw tables into the store at `store_root`, by default a new one."""
    store = CuratedStore(
        spark, store_root or new_work_dir(spark, purpose),
        read_table(spark, tables_dir, "run_events") if with_ledger else None,
        read_table(spark, tables_dir, "file_events") if with_ledger else None,
    )
    return Loader(spark, raw_tables(spark, tables_dir), store, load_time)


def loaded_group(spark: SparkSession, tables_dir: str, group: str, label: str, load_time) -> DataFrame:
    """The curated table of one group after loading a snapshot of it into a new store."""
    loader = new_loader(spark, tables_dir, load_time, False, "load")
    result = loader.sync(label, force=True, groups=[group], statistics=False)
    if not result.success:
        raise RuntimeError(f"loading {group} of {label} failed: {result.errors or [f.error for f in result.files if f.error]}")
    return loader.store.read(GROUP_LOADS[group][0])


def history_store(spark: SparkSession, tables_dir: str, load_time=DEFAULT_LOAD_TIME) -> CuratedStore:
    """A new store with every snapshot loaded, oldest first; a failed load is an error."""
    loader = new_loader(spark, tables_dir, load_time, False, "history")
    failed = [result.label for result in loader.history() if not result.success]
    if failed:
        raise RuntimeError(f"loading failed for {', '.join(failed)}")
    return loader.store
