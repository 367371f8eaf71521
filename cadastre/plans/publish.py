"""Publishing curated tables by name, and refreshing their statistics."""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators.view import company_view
from cadastre.plans.store import CuratedStore
from cadastre.specs import DIMENSIONS

log = logging.getLogger(__name__)

MAIN_KEYS = {
    "empresas": ["cnpj_basico"],
    "estabelecimentos": ["cnpj_completo"],
    "socios": ["id_socio"],
    "simples": ["cnpj_basico"],
}
# Tables joined on the company key are bucketed by it, so the view's joins
# read matching buckets side by side instead of shuffling both sides.
BUCKET_COLUMN = "cnpj_basico"
BUCKETED = {"empresas", "estabelecimentos", "simples", "socios"}
VIEW_NAME = "vw_empresas_completo"
PUBLISHED_TABLES = [*MAIN_KEYS, *[d.table for d in DIMENSIONS]]


def _published_frames(store: CuratedStore) -> dict[str, tuple[DataFrame, list[str]]]:
    frames = {name: (store.read(name), key) for name, key in MAIN_KEYS.items()}
    dims = store.read("dimensoes")
    for d in DIMENSIONS:
        frames[d.table] = (
            dims.filter(F.col("table_name") == d.table).drop("table_name"),
            ["codigo"],
        )
    return frames


def publish_tables(spark: SparkSession, store: CuratedStore, database: str | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Write each curated table sorted by key, register it by name, and register the view.

    Each table is written from the store's current version to a new folder
    under the store and registered as an external Parquet table; publishing
    again registers a new folder with the same content. The tables
    joined on the company key are bucketed by it (`buckets`, default the
    session's shuffle partitions) and sorted by their own key within each
    bucket. Returns (table_name, row_count, column_count) per published name.
    """
    prefix = f"{database}." if database else ""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, edition = [], uuid.uuid4().hex[:12]
    for name, (df, key) in _published_frames(store).items():
        path = store.path("published", edition, name)
        spark.sql(f"DROP TABLE IF EXISTS {prefix}{name}")
        if name in BUCKETED:
            # A full key begins with the company key; only partners have a key of their own.
            sort = key if name == "socios" else [BUCKET_COLUMN] + [k for k in key if k != BUCKET_COLUMN]
            (df.repartition(buckets, BUCKET_COLUMN).write.option("path", path)
             .bucketBy(buckets, BUCKET_COLUMN).sortBy(*sort).format("parquet").saveAsTable(f"{prefix}{name}"))
        else:
            df.orderBy(*key).write.parquet(path)
            spark.catalog.createTable(f"{prefix}{name}", path=path, source="parquet")
        rows.append((name, len(df.columns)))
    tables = {name: spark.table(f"{prefix}{name}") for name, _ in rows}
    dims = None
    for d in DIMENSIONS:
        part = tables[d.table].select(F.lit(d.table).alias("table_name"), "codigo", "descricao")
        dims = part if dims is None else dims.unionByName(part)
    view = company_view(tables["estabelecimentos"], tables["empresas"], tables["simples"], dims)
    view.createOrReplaceTempView(VIEW_NAME)
    out = None
    for name, ncols in [*rows, (VIEW_NAME, len(view.columns))]:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(ncols).alias("column_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


_STATS_ROWS = re.compile(r"([0-9]+) rows")


def analyze_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Refresh table and column statistics; a failure is logged and the table left out.

    Returns (table_name, row_count) as recorded in the refreshed statistics.
    """
    rows = []
    for name in names:
        try:
            spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
            stats = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] == "Statistics"]
            m = _STATS_ROWS.search(stats[0][1]) if stats else None
            if m is None:
                raise RuntimeError("no row count in the refreshed statistics")
            rows.append((name, int(m.group(1))))
        except Exception as exc:
            log.warning("refreshing statistics of %s failed: %s", name, exc)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_statistics(spark: SparkSession, store: CuratedStore, tables: list[str]) -> DataFrame:
    """Register the current version of curated tables as `curated_<table>` and analyse them."""
    for table in tables:
        name, path = f"curated_{table}", store.location(table)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source="parquet")
    return analyze_tables(spark, [f"curated_{table}" for table in tables])
