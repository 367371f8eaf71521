"""Manifests of remote archives from fetched listing pages.

Input is a table of pages already fetched: (source, url, body).  The
primary server answers WebDAV PROPFIND with multistatus XML, the mirror
serves Apache-style HTML indexes.  Every step is a per-page expression
(`from_xml`, `regexp_extract_all`, `explode`), so any number of servers and
snapshot folders is one narrow job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.dates import listing_timestamp, snapshot_date
from cadastre.functions.text import strip_text
from cadastre.functions.values import (
    SNAPSHOT_LABEL_PATTERN,
    archive_group,
    archive_partition,
    last_path_segment,
    percent_decode,
    size_bytes,
)
from cadastre.specs import DIMENSION_GROUPS

MANIFEST_COLUMNS = ["page_url", "name", "url", "grupo", "partition", "size_bytes", "last_modified"]
SNAPSHOT_MANIFEST_COLUMNS = [
    "snapshot_label", "source", "name", "url", "grupo", "partition", "size_bytes", "last_modified",
]
_FOLDER_URL = r"/[0-9]{4}-[0-9]{2}(-[0-9]{2})?/$"
_DAV_SCHEMA = (
    "response array<struct<href string, "
    "propstat array<struct<prop struct<getcontentlength string, getlastmodified string>>>>>"
)


def folder_label(url: Column | str) -> Column:
    """The snapshot folder named by a page URL (its last path segment)."""
    return last_path_segment(url)


def _dav_document(body: Column) -> Column:
    """Parse multistatus XML; tags in the DAV: namespace are read under any prefix."""
    prefix = F.regexp_extract(body, r"xmlns:([A-Za-z_][A-Za-z0-9_.-]*)=[\"']DAV:[\"']", 1)
    plain = F.regexp_replace(body, F.concat(F.lit("<(/?)"), prefix, F.lit(":")), F.lit("<$1"))
    return F.from_xml(plain, _DAV_SCHEMA)


def dav_entries(pages: DataFrame) -> DataFrame:
    """Every WebDAV response of the primary pages: (source, page_url, href, size text, time text)."""
    doc = pages.select("source", F.col("url").alias("page_url"), _dav_document(F.col("body")).alias("doc"))
    resp = doc.select("source", "page_url", F.explode("doc.response").alias("r"))

    def first(field: str) -> Column:
        return F.get(F.array_compact(F.transform("r.propstat", lambda p: p["prop"][field])), 0)

    return resp.select(
        "source", "page_url", F.col("r.href").alias("href"),
        first("getcontentlength").alias("size_text"), first("getlastmodified").alias("time_text"),
    )


def _with_classes(df: DataFrame) -> DataFrame:
    return df.withColumns({"grupo": archive_group("name"), "partition": archive_partition("name")})


def webdav_entries(pages: DataFrame) -> DataFrame:
    """.zip entries of primary folder pages, keeping the raw size and time texts."""
    folders = pages.filter((F.col("source") == "primary") & F.col("url").rlike(_FOLDER_URL))
    e = dav_entries(folders).withColumn("name", percent_decode(last_path_segment("href")))
    e = e.filter(F.col("name").endswith(".zip"))
    size = strip_text("size_text")
    return _with_classes(e.select(
        "source", "page_url", "name",
        F.concat("page_url", "name").alias("url"),
        F.when(size.rlike("^[0-9]+$"), size.try_cast("bigint")).alias("size_bytes"),
        listing_timestamp("time_text").alias("last_modified"),
        "size_text", "time_text",
    ))


def manifest_from_webdav(pages: DataFrame) -> DataFrame:
    """One manifest row per .zip of each primary folder listing."""
    return webdav_entries(pages).select(*MANIFEST_COLUMNS)


# A link in either kind of quotes, and the text after it up to the next link or line end.
_PRE_LINK = r"""(?i)<a\s[^>]*?href=(["'])([^"'>]*)\1[^>]*>.*?</a>((?:(?!<a\s)[^\n])*)"""
_CELL_LINK = r"""(?i)href=(["'])([^"'>]*)\1"""
_SIZE_TOKEN = r"([0-9]+(?:\.[0-9]+)?[ \t]*[KkMmGg])(?![A-Za-z])"
_MINUTE_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2})"


def html_entries(pages: DataFrame) -> DataFrame:
    """.zip entries of mirror folder pages from the first <pre> block, else from table rows."""
    folders = pages.filter((F.col("source") == "mirror") & F.col("url").rlike(_FOLDER_URL))
    pre = F.regexp_extract(F.col("body"), r"(?is)<pre[^>]*>(.*?)</pre>", 1)
    pre_links = F.arrays_zip(
        F.regexp_extract_all(pre, F.lit(_PRE_LINK), 2).alias("href"),
        F.regexp_extract_all(pre, F.lit(_PRE_LINK), 3).alias("rest"),
    )
    pre_items = F.transform(
        F.filter(pre_links, lambda x: x["href"].endswith(".zip")),
        lambda x: F.struct(
            x["href"].alias("href"),
            F.nullif(F.regexp_extract(x["rest"], _SIZE_TOKEN, 1), F.lit("")).alias("size_text"),
            F.nullif(F.regexp_extract(x["rest"], _MINUTE_TIME, 1), F.lit("")).alias("time_text"),
        ),
    )
    rows = F.transform(
        F.regexp_extract_all(F.col("body"), F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1),
        lambda r: F.regexp_extract_all(r, F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1),
    )
    row_items = F.transform(
        F.filter(
            rows,
            lambda cells: (F.size(cells) >= 4)
            & F.regexp_extract(cells[1], _CELL_LINK, 2).endswith(".zip"),
        ),
        lambda cells: F.struct(
            F.regexp_extract(cells[1], _CELL_LINK, 2).alias("href"),
            strip_text(cells[3]).alias("size_text"),
            strip_text(cells[2]).alias("time_text"),
        ),
    )
    items = F.when(F.size(pre_items) > 0, pre_items).otherwise(row_items)
    e = folders.select("source", F.col("url").alias("page_url"), F.explode(items).alias("i"))
    e = e.select("source", "page_url", F.substring_index("i.href", "/", -1).alias("name"), "i.size_text", "i.time_text")
    return _with_classes(e.select(
        "source", "page_url", "name",
        F.concat(F.regexp_replace("page_url", "/$", ""), F.lit("/"), F.col("name")).alias("url"),
        size_bytes("size_text").alias("size_bytes"),
        listing_timestamp("time_text").alias("last_modified"),
        "size_text", "time_text",
    ))


def manifest_from_html(pages: DataFrame) -> DataFrame:
    """One manifest row per .zip of each mirror folder index."""
    return html_entries(pages).select(*MANIFEST_COLUMNS)


def list_snapshots(pages: DataFrame) -> DataFrame:
    """(source, snapshot_label) of every snapshot-shaped folder listed by a root page."""
    roots = pages.filter(~folder_label("url").rlike(SNAPSHOT_LABEL_PATTERN))
    dav_hrefs = dav_entries(roots.filter(F.col("source") == "primary")).select("source", "href")
    html_hrefs = roots.filter(F.col("source") != "primary").select(
        "source", F.explode(F.regexp_extract_all("body", F.lit(r'''(?i)<a\s[^>]*href=(["'])(.*?)\1'''), 2)).alias("href")
    )
    hrefs = dav_hrefs.unionByName(html_hrefs)
    label = percent_decode(last_path_segment("href"))
    return (
        hrefs.select("source", label.alias("snapshot_label"))
        .filter(F.col("snapshot_label").rlike(SNAPSHOT_LABEL_PATTERN))
        .distinct()
    )


def resolve_requests(labels: list[str], requests: DataFrame, column: str = "request") -> DataFrame:
    """Resolve requested labels against the available ones.

    NULL or blank asks for the greatest label; otherwise the stripped request
    without its trailing '/' matches exactly, then a day's month, then the
    greatest day folder of a month; else NULL (not found). `labels` is the
    folder list of one server: a few dozen names, passed as a literal array.
    """
    avail = F.array(*[F.lit(x) for x in sorted(set(labels))]) if labels else F.array().cast("array<string>")
    q = F.regexp_replace(strip_text(column), "/$", "")
    greatest = F.array_max(avail)
    month_days = F.array_max(F.filter(avail, lambda x: x.startswith(F.concat(q, F.lit("-")))))
    resolved = (
        F.when(F.col(column).isNull() | (strip_text(column) == ""), greatest)
        .when(F.array_contains(avail, q), q)
        .when(q.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.array_contains(avail, F.substring(q, 1, 7)), F.substring(q, 1, 7))
        .when(q.rlike(r"^[0-9]{4}-[0-9]{2}$"), month_days)
    )
    return requests.select(
        F.col(column).alias("request"), resolved.alias("resolved"), snapshot_date(resolved).alias("snapshot_date")
    )


def source_labels(pages: DataFrame, source: str) -> list[str]:
    """Snapshot folders offered by one server (a listing-sized result)."""
    rows = list_snapshots(pages).filter(F.col("source") == source).select("snapshot_label").collect()
    return [r[0] for r in rows]


def build_manifest(pages: DataFrame, request: str | None) -> tuple[DataFrame, dict]:
    """Manifest of the requested snapshot: primary listing first, else the mirror's.

    Returns the manifest and a report with the resolved label per server
    and the source used ('primary', 'mirror' or None when not found).
    """
    spark = pages.sparkSession
    req = spark.createDataFrame([(request,)], "request string")
    report = {"request": request}
    chosen = None
    for source, entries in (("primary", webdav_entries), ("mirror", html_entries)):
        labels = source_labels(pages, source)
        resolved = resolve_requests(labels, req).collect()[0]["resolved"]
        report[f"{source}_label"] = resolved
        if resolved is None:
            continue
        rows = entries(pages.filter(folder_label("url") == resolved)).filter(F.col("source") == source)
        rows = rows.withColumn("snapshot_label", F.lit(resolved)).select(*SNAPSHOT_MANIFEST_COLUMNS)
        if rows.limit(1).count() > 0:
            chosen = rows
            report["source"] = source
            report["snapshot_label"] = resolved
            break
    if chosen is None:
        report["source"] = None
        report["snapshot_label"] = None
        chosen = spark.createDataFrame([], webdav_entries(pages.limit(0)).withColumn(
            "snapshot_label", F.lit(None).cast("string")).select(*SNAPSHOT_MANIFEST_COLUMNS).schema)
    return chosen, report


def prefer_primary_source(pages: DataFrame) -> DataFrame:
    """Per snapshot folder: all primary rows, or all mirror rows when the primary has none."""
    primary = webdav_entries(pages).withColumn("snapshot_label", folder_label("page_url"))
    mirror = html_entries(pages).withColumn("snapshot_label", folder_label("page_url"))
    primary = primary.select(*SNAPSHOT_MANIFEST_COLUMNS)
    fallback = mirror.join(primary.select("snapshot_label").distinct(), "snapshot_label", "left_anti")
    return primary.unionByName(fallback.select(*SNAPSHOT_MANIFEST_COLUMNS))


def snapshot_volume(pages: DataFrame) -> DataFrame:
    """File count and total listed bytes per server and snapshot folder."""
    rows = webdav_entries(pages).unionByName(html_entries(pages))
    return rows.groupBy("source", folder_label("page_url").alias("snapshot_label")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.coalesce("size_bytes", F.lit(0))), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def select_files(manifest: DataFrame, dimensions_only: bool = False, groups: list[str] | None = None) -> DataFrame:
    """Dimension files only, or the named groups (case-insensitive), else everything."""
    if dimensions_only:
        return manifest.filter(F.col("grupo").isin(*DIMENSION_GROUPS))
    if groups:
        return manifest.filter(F.lower("grupo").isin(*[g.lower() for g in groups]))
    return manifest
