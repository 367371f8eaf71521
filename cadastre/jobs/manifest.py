"""Jobs that discover archives from fetched listing pages and check what landed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.functions.dates import snapshot_date
from cadastre.functions.text import is_blank
from cadastre.functions.values import archive_group, archive_partition
from cadastre.operators import ledger
from cadastre.sources import archives, listings
from cadastre.specs import ROW_TABLES
from cadastre.session import new_work_dir
from cadastre.tables import DEFAULT_SNAPSHOT, read_table

log = logging.getLogger(__name__)


def _pages(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def manifest_from_webdav_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows of every primary (WebDAV) folder listing."""
    return listings.manifest_from_webdav(_pages(spark, tables_dir))


def manifest_from_html_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows of every mirror (HTML) folder index."""
    return listings.manifest_from_html(_pages(spark, tables_dir))


def list_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot folders offered by each server's root listing."""
    return listings.list_snapshots(_pages(spark, tables_dir))


def prefer_primary_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot folder, the primary manifest or else the whole mirror manifest."""
    return listings.prefer_primary_source(_pages(spark, tables_dir))


def classify_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and shard of every archive name found in the row tables."""
    names = None
    for table in [*ROW_TABLES, "code_rows"]:
        part = read_table(spark, tables_dir, table).select(F.col("source_file").alias("name"))
        names = part if names is None else names.unionByName(part)
    names = names.distinct()
    return names.select("name", archive_group("name").alias("grupo"), archive_partition("name").alias("partition"))


# Group and shard of every archive name, stated in SQL over the row tables.
CLASSIFY_ARCHIVES_SQL = """
WITH names AS (
    SELECT DISTINCT source_file AS name FROM (
        SELECT source_file FROM establishment_rows UNION ALL SELECT source_file FROM company_rows
        UNION ALL SELECT source_file FROM partner_rows UNION ALL SELECT source_file FROM tax_option_rows
        UNION ALL SELECT source_file FROM code_rows) AS all_names
), stems AS (SELECT name, replace(name, '.zip', '') AS stem FROM names)
SELECT name,
       CASE WHEN regexp_full_match(stem, '(Empresas|Estabelecimentos|Socios)[0-9]+')
            THEN regexp_extract(stem, '^(Empresas|Estabelecimentos|Socios)', 1) ELSE stem END AS grupo,
       CASE WHEN regexp_full_match(stem, '(Empresas|Estabelecimentos|Socios)[0-9]+')
            THEN TRY_CAST(regexp_extract(stem, '([0-9]+)$', 1) AS INTEGER) END AS partition
FROM stems
"""


_TAG = "(?:[A-Za-z_][A-Za-z0-9_.-]*:)?"
_WEBDAV_ENTRIES_CTE = rf"""
dav_pages AS (
    SELECT source, url AS page_url, body FROM listing_pages
    WHERE source = 'primary' AND regexp_matches(url, '/[0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?/$')
), dav_responses AS (
    SELECT source, page_url, unnest(regexp_extract_all(body, '(?s)<{_TAG}response>(.*?)</{_TAG}response>', 1)) AS r
    FROM dav_pages
), dav_fields AS (
    SELECT source, page_url,
           regexp_extract(r, '<{_TAG}href>([^<]*)</', 1) AS href,
           NULLIF(regexp_extract(r, '<{_TAG}getcontentlength>([^<]*)</', 1), '') AS size_text,
           NULLIF(regexp_extract(r, '<{_TAG}getlastmodified>([^<]*)</', 1), '') AS time_text
    FROM dav_responses
), dav_named AS (
    SELECT *, coalesce(url_decode(replace(regexp_extract(rtrim(href, '/'), '([^/]*)$', 1), '+', '%2B')),
                       regexp_extract(rtrim(href, '/'), '([^/]*)$', 1)) AS name
    FROM dav_fields
), webdav_entries AS (
    SELECT source, page_url, name, page_url || name AS url, replace(name, '.zip', '') AS stem,
           CASE WHEN regexp_full_match(trim(size_text), '[0-9]+') THEN TRY_CAST(trim(size_text) AS BIGINT) END
               AS size_bytes,
           time_text,
           try_strptime(regexp_extract(trim(time_text),
                        '^[A-Za-z]{{3}}, ([0-9]{{2}} [A-Za-z]{{3}} [0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) [A-Za-z]+$', 1),
                        '%d %b %Y %H:%M:%S') AS last_modified
    FROM dav_named WHERE ends_with(name, '.zip')
)"""


def _html_entries_sql() -> str:
    from cadastre.functions.text import BLANK_CHARACTERS_SQL

    strip = "trim({x}, " + BLANK_CHARACTERS_SQL + ")"
    cell_time = strip.replace("{x}", "cells[3]")
    cell_size = strip.replace("{x}", "cells[4]")
    return rf"""
pages AS (
    SELECT source, url AS page_url, body,
           regexp_extract(body, '(?is)<pre[^>]*>(.*?)</pre>', 1) AS pre
    FROM listing_pages
    WHERE source = 'mirror' AND regexp_matches(url, '/[0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?/$')
), pre_links AS (
    SELECT source, page_url,
           unnest(regexp_extract_all(pre, '(?i)<a\s[^>]*href="([^"]*)"[^>]*>.*?</a>([^
]*)', 1)) AS href,
           unnest(regexp_extract_all(pre, '(?i)<a\s[^>]*href="([^"]*)"[^>]*>.*?</a>([^
]*)', 2)) AS rest
    FROM pages
), pre_items AS (
    SELECT source, page_url, href,
           NULLIF(regexp_extract(rest, '([0-9]+(?:\.[0-9]+)?[ 	]*[KkMmGg])(?:[^A-Za-z]|$)', 1), '') AS size_text,
           NULLIF(regexp_extract(rest, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}})', 1), '') AS time_text
    FROM pre_links WHERE ends_with(href, '.zip')
), table_rows AS (
    SELECT source, page_url, regexp_extract_all(row_html, '(?is)<td[^>]*>(.*?)</td>', 1) AS cells
    FROM (SELECT source, page_url, unnest(regexp_extract_all(body, '(?is)<tr[^>]*>(.*?)</tr>', 1)) AS row_html
          FROM pages) AS r
), row_items AS (
    SELECT source, page_url, regexp_extract(cells[2], '(?i)href="([^"]*)"', 1) AS href,
           {cell_size} AS size_text, {cell_time} AS time_text
    FROM table_rows
    WHERE len(cells) >= 4 AND ends_with(regexp_extract(cells[2], '(?i)href="([^"]*)"', 1), '.zip')
), items AS (
    SELECT * FROM pre_items
    UNION ALL
    SELECT * FROM row_items WHERE page_url NOT IN (SELECT page_url FROM pre_items)
), html_entries AS (
    SELECT source, page_url, name, rtrim(page_url, '/') || '/' || name AS url, stem, size_text, time_text,
           regexp_extract({strip.replace('{x}', 'size_text')},
                          '^([0-9]+[.]?[0-9]*|[.][0-9]+)[ 	]*([KkMmGg]?)$', ['n', 'u']) AS sz,
           {strip.replace('{x}', 'time_text')} AS tt
    FROM (SELECT *, regexp_extract(href, '([^/]*)$', 1) AS name,
                 replace(regexp_extract(href, '([^/]*)$', 1), '.zip', '') AS stem FROM items) AS n
)"""


_CLASSES = """
       CASE WHEN regexp_full_match(stem, '(Empresas|Estabelecimentos|Socios)[0-9]+')
            THEN regexp_extract(stem, '^(Empresas|Estabelecimentos|Socios)', 1) ELSE stem END AS grupo,
       CASE WHEN regexp_full_match(stem, '(Empresas|Estabelecimentos|Socios)[0-9]+')
            THEN TRY_CAST(regexp_extract(stem, '([0-9]+)$', 1) AS INTEGER) END AS partition"""
_HTML_SIZE = """
       CASE WHEN sz.n <> '' THEN CAST(floor(TRY_CAST(sz.n AS DECIMAL(38,10)) *
            CASE upper(sz.u) WHEN 'K' THEN 1024 WHEN 'M' THEN 1048576 WHEN 'G' THEN 1073741824 ELSE 1 END) AS BIGINT)
       END AS size_bytes"""
_HTML_TIME = """
       coalesce(
           CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(tt, '%Y-%m-%d %H:%M') END,
           CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                THEN try_strptime(tt, '%Y-%m-%dT%H:%M') END,
           try_strptime(regexp_extract(tt, '^[A-Za-z]{3}, ([0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) [A-Za-z]+$', 1),
                        '%d %b %Y %H:%M:%S')) AS last_modified"""

# Manifest rows of both servers' folder listings, their size and time texts, the
# volume per folder, the source preferred per folder and the folders each root
# lists, stated in SQL with regular expressions over the fetched pages.
MANIFEST_FROM_WEBDAV_SQL = ("WITH " + _WEBDAV_ENTRIES_CTE + " SELECT page_url, name, url," + _CLASSES
                            + ", size_bytes, last_modified FROM webdav_entries")
MANIFEST_FROM_HTML_SQL = ("WITH " + _html_entries_sql() + " SELECT page_url, name, url," + _CLASSES + ","
                          + _HTML_SIZE + "," + _HTML_TIME + " FROM html_entries")
MANIFEST_SIZES_SQL = ("WITH " + _html_entries_sql() + " SELECT page_url, name, size_text," + _HTML_SIZE
                      + " FROM html_entries")
_BOTH = ("WITH " + _WEBDAV_ENTRIES_CTE + ", " + _html_entries_sql() + """,
all_entries AS (
    SELECT source, page_url, name, url, stem, size_bytes, time_text, last_modified FROM webdav_entries
    UNION ALL
    SELECT source, page_url, name, url, stem,""" + _HTML_SIZE + ", time_text," + _HTML_TIME + """ FROM html_entries
), labelled AS (SELECT *, regexp_extract(rtrim(page_url, '/'), '([^/]*)$', 1) AS snapshot_label FROM all_entries)""")
MANIFEST_TIMESTAMPS_SQL = _BOTH + " SELECT page_url, name, time_text, last_modified FROM labelled"
SNAPSHOT_VOLUME_SQL = _BOTH + """
SELECT source, snapshot_label, COUNT(*) AS files, CAST(coalesce(sum(coalesce(size_bytes, 0)), 0) AS BIGINT) AS total_bytes
FROM labelled GROUP BY source, snapshot_label"""
PREFER_PRIMARY_SOURCE_SQL = _BOTH + """
SELECT snapshot_label, source, name, url,""" + _CLASSES + """, size_bytes, last_modified FROM labelled
WHERE source = 'primary'
   OR snapshot_label NOT IN (SELECT snapshot_label FROM labelled WHERE source = 'primary')"""
LIST_SNAPSHOTS_SQL = rf"""
WITH roots AS (
    SELECT source, body FROM listing_pages
    WHERE NOT regexp_full_match(regexp_extract(rtrim(url, '/'), '([^/]*)$', 1), '[0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?')
), hrefs AS (
    SELECT source, unnest(regexp_extract_all(body, '<{_TAG}href>([^<]*)</', 1)) AS href
    FROM roots WHERE source = 'primary'
    UNION ALL
    SELECT source, unnest(regexp_extract_all(body, '(?i)<a\s[^>]*href="([^"]*)"', 1)) FROM roots WHERE source <> 'primary'
), labels AS (
    SELECT source, coalesce(url_decode(replace(regexp_extract(rtrim(href, '/'), '([^/]*)$', 1), '+', '%2B')),
                            regexp_extract(rtrim(href, '/'), '([^/]*)$', 1)) AS snapshot_label
    FROM hrefs
)
SELECT DISTINCT source, snapshot_label FROM labels
WHERE regexp_full_match(snapshot_label, '[0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?')
"""


def _build_manifest_sql(request: str | None) -> str:
    """The manifest of one requested label: primary folder first, else the mirror's."""
    from cadastre.functions.text import BLANK_CHARACTERS_SQL

    q = "NULL" if request is None else "'" + request.replace("'", "''") + "'"
    stripped = f"trim({q}, {BLANK_CHARACTERS_SQL})"
    q2 = f"regexp_replace({stripped}, '/$', '')"
    offered = LIST_SNAPSHOTS_SQL.strip().replace("SELECT DISTINCT source, snapshot_label FROM labels",
                                                 ", offered AS (SELECT DISTINCT source, snapshot_label FROM labels")
    offered = offered.replace("WITH roots AS", "roots AS", 1) + ")"
    return _BOTH + ", " + offered + f""",
resolved AS (
    SELECT source,
           CASE WHEN {q} IS NULL OR {stripped} = '' THEN max(snapshot_label)
                WHEN bool_or(snapshot_label = {q2}) THEN {q2}
                WHEN regexp_full_match({q2}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND bool_or(snapshot_label = substring({q2}, 1, 7)) THEN substring({q2}, 1, 7)
                WHEN regexp_full_match({q2}, '[0-9]{{4}}-[0-9]{{2}}')
                     THEN max(snapshot_label) FILTER (WHERE starts_with(snapshot_label, {q2} || '-'))
           END AS label
    FROM offered GROUP BY source
), primary_rows AS (
    SELECT l.* FROM labelled AS l JOIN resolved AS r ON r.source = 'primary' AND l.source = 'primary'
      AND l.snapshot_label = r.label
), mirror_rows AS (
    SELECT l.* FROM labelled AS l JOIN resolved AS r ON r.source = 'mirror' AND l.source = 'mirror'
      AND l.snapshot_label = r.label
), chosen AS (
    SELECT * FROM primary_rows
    UNION ALL
    SELECT * FROM mirror_rows WHERE NOT EXISTS (SELECT 1 FROM primary_rows)
), manifest AS (
    SELECT snapshot_label, source, name, url, {_CLASSES.strip()}, size_bytes, last_modified FROM chosen
)"""


BUILD_MANIFEST_SQL = _build_manifest_sql(None) + " SELECT * FROM manifest"
SELECT_FILES_SQL = (_build_manifest_sql("2025-12")
                    + " SELECT * FROM manifest WHERE lower(grupo) IN ('empresas', 'simples')")


def _pending_files_sql(label: str) -> str:
    from cadastre.jobs.ledger import _FILE_LEDGER_CTE, _LOADED_CTE, _RUNS_CTE

    return (_build_manifest_sql(label) + "," + _FILE_LEDGER_CTE + "," + _RUNS_CTE + "," + _LOADED_CTE + """
SELECT m.* FROM manifest AS m
WHERE NOT EXISTS (
    SELECT 1 FROM loaded AS l
    WHERE l.nome_arquivo = m.name
      AND l.snapshot_date = TRY_CAST(CASE WHEN length(m.snapshot_label) = 7 THEN m.snapshot_label || '-01'
                                          ELSE m.snapshot_label END AS DATE))""")


PENDING_FILES_SQL = _pending_files_sql("2025-12")


def _reusable_artifacts_sql(label: str) -> str:
    from cadastre.functions.text import BLANK_CHARACTERS_SQL

    pending = _pending_files_sql(label).replace("\nSELECT m.* FROM manifest AS m", ",\npending AS (SELECT m.* FROM manifest AS m", 1) + ")"
    blank = f"(cnpj_basico IS NULL OR trim(cnpj_basico, {BLANK_CHARACTERS_SQL}) = '')"
    staged = " UNION ALL ".join(
        f"SELECT source_file, {blank} AS blank FROM {t} WHERE snapshot = '{label}'"
        for t in ("establishment_rows", "company_rows", "partner_rows", "tax_option_rows")
    ) + f" UNION ALL SELECT source_file, FALSE FROM code_rows WHERE snapshot = '{label}'"
    return pending + f""",
staged AS (
    SELECT source_file, COUNT(*) FILTER (WHERE NOT blank) AS rows_written, COUNT(*) FILTER (WHERE blank) AS rows_rejected
    FROM ({staged}) AS s GROUP BY source_file
)
SELECT p.name, CASE WHEN s.source_file IS NOT NULL THEN 'reuse' ELSE 'process' END AS action,
       s.rows_written, s.rows_rejected
FROM pending AS p LEFT JOIN staged AS s ON s.source_file = p.name"""


REUSABLE_ARTIFACTS_SQL = _reusable_artifacts_sql("2025-12")


def manifest_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size texts of the mirror indexes parsed into bytes."""
    return listings.html_entries(_pages(spark, tables_dir)).select("page_url", "name", "size_text", "size_bytes")


def manifest_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time texts of both servers' listings parsed into timestamps."""
    pages = _pages(spark, tables_dir)
    cols = ["page_url", "name", "time_text", "last_modified"]
    return listings.webdav_entries(pages).select(*cols).unionByName(listings.html_entries(pages).select(*cols))


def snapshot_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count and listed bytes per server and snapshot folder."""
    return listings.snapshot_volume(_pages(spark, tables_dir))


def build_manifest_job(spark: SparkSession, tables_dir: str, request: str | None = None) -> DataFrame:
    """Manifest of the requested snapshot (latest when None), primary first."""
    manifest, report = listings.build_manifest(_pages(spark, tables_dir), request)
    if report["source"] is None:
        log.warning("snapshot %r not found on any server", request)
    else:
        log.info("snapshot %s resolved from %s", report["snapshot_label"], report["source"])
    return manifest


def select_files_job(spark: SparkSession, tables_dir: str, dimensions_only: bool = False,
                     groups: list[str] | None = ("empresas", "SIMPLES")) -> DataFrame:
    """The 2025-12 manifest cut to dimension files or to the named groups."""
    manifest, _ = listings.build_manifest(_pages(spark, tables_dir), DEFAULT_SNAPSHOT)
    return listings.select_files(manifest, dimensions_only, list(groups) if groups else None)


def pending_manifest(spark: SparkSession, tables_dir: str, label: str, force: bool) -> DataFrame:
    manifest, _ = listings.build_manifest(_pages(spark, tables_dir), label)
    if force:
        return manifest
    runs = ledger.run_ledger(read_table(spark, tables_dir, "run_events"))
    files = ledger.file_ledger(read_table(spark, tables_dir, "file_events"))
    done = ledger.loaded_files(runs, files).select("snapshot_date", F.col("nome_arquivo").alias("name"))
    keyed = manifest.withColumn("snapshot_date", snapshot_date("snapshot_label"))
    return keyed.join(done, ["snapshot_date", "name"], "left_anti").select(*manifest.columns)


def pending_files_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                      force: bool = False) -> DataFrame:
    """A snapshot's manifest minus the files already loaded for it."""
    return pending_manifest(spark, tables_dir, label, force)


def staged_file_counts(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Per staged source file of a snapshot: rows with and without a company key."""
    parts = []
    for table in ROW_TABLES:
        rows = read_table(spark, tables_dir, table).filter(F.col("snapshot") == label)
        parts.append(rows.select("source_file", is_blank("cnpj_basico").alias("_blank")))
    codes = read_table(spark, tables_dir, "code_rows").filter(F.col("snapshot") == label)
    parts.append(codes.select("source_file", F.lit(False).alias("_blank")))
    staged = parts[0]
    for p in parts[1:]:
        staged = staged.unionByName(p)
    return staged.groupBy("source_file").agg(
        F.count_if(~F.col("_blank")).alias("rows_written"), F.count_if(F.col("_blank")).alias("rows_rejected")
    )


def reusable_artifacts_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT,
                           force: bool = False) -> DataFrame:
    """Pending files split into 'reuse' (committed staged rows exist) and 'process'."""
    pending = pending_manifest(spark, tables_dir, label, force).select("name")
    if force:
        return pending.select(
            "name", F.lit("process").alias("action"),
            F.lit(None).cast("bigint").alias("rows_written"), F.lit(None).cast("bigint").alias("rows_rejected"),
        )
    counts = staged_file_counts(spark, tables_dir, label).withColumnRenamed("source_file", "name")
    joined = pending.join(counts, "name", "left")
    reuse = F.col("rows_written").isNotNull()
    return joined.select(
        "name", F.when(reuse, "reuse").otherwise("process").alias("action"), "rows_written", "rows_rejected"
    )


def _landed(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "landed_archives")


def reconcile_landed_files_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per listed archive: is the landed copy complete, by size or by opening as a ZIP."""
    manifest, _ = listings.build_manifest(_pages(spark, tables_dir), label)
    prefix = f"landing/{label}/"
    landed = _landed(spark, tables_dir).filter(F.col("path").startswith(prefix))
    shallow = archives.audit_landed(landed, deep=False)
    landed_info = landed.select("path", F.col("length").alias("landed_bytes")).join(shallow, "path", "left")
    rows = manifest.select(
        "name", F.concat(F.lit(prefix), F.col("name")).alias("path"), F.col("size_bytes").alias("listed_bytes")
    ).join(landed_info, "path", "left")
    by_size = (
        F.col("landed_bytes").isNotNull() & F.col("listed_bytes").isNotNull()
        & (F.abs(F.col("landed_bytes") - F.col("listed_bytes")) / F.greatest(F.col("listed_bytes"), F.lit(1)) <= 0.05)
    )
    opens = F.coalesce(F.col("members") >= 1, F.lit(False)) & F.col("verdict").isin("ok", "bad_crc")
    complete = F.when(F.col("landed_bytes").isNull(), F.lit(False)).otherwise(by_size | opens)
    return rows.select("name", "path", "listed_bytes", "landed_bytes", complete.alias("complete"))


def audit_archives_job(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """One verdict per expected or landed archive path of a snapshot."""
    manifest, _ = listings.build_manifest(_pages(spark, tables_dir), label)
    prefix = f"landing/{label}/"
    expected = manifest.select(F.concat(F.lit(prefix), F.col("name")).alias("path"))
    landed = _landed(spark, tables_dir).filter(F.col("path").startswith(prefix))
    audited = archives.audit_landed(landed)
    joined = expected.join(audited, "path", "full")
    return joined.select("path", F.coalesce("verdict", F.lit("missing")).alias("verdict"), "members")


def classify_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every member of every readable landed archive."""
    return archives.classify_members(_landed(spark, tables_dir))


def scan_zipped_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every member of every sound landed archive; a report names the archives that were not read."""
    return archives.scan_zipped_csv(_landed(spark, tables_dir), new_work_dir(spark, "archives"))[0]
