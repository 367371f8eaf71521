"""Listing pages to manifest rows, on small pages built here (made up for the test)."""

import datetime as dt

from cadastre.sources import listings

DAV_PAGE = """<?xml version="1.0" encoding="utf-8"?>
<D:multistatus xmlns:D="DAV:">
<D:response><D:href>/dav/c/2026-04/</D:href><D:propstat><D:prop></D:prop></D:propstat></D:response>
<D:response><D:href>/dav/c/2026-04/Empresas%2B1.zip</D:href><D:propstat><D:prop>
<D:getcontentlength>1000</D:getcontentlength><D:getlastmodified>Thu, 01 Jan 2026 00:00:00 GMT</D:getlastmodified>
</D:prop></D:propstat></D:response>
<D:response><D:href>/dav/c/2026-04/Simples.zip</D:href><D:propstat><D:prop>
<D:getcontentlength>junk</D:getcontentlength></D:prop></D:propstat></D:response>
<D:response><D:href>/dav/c/2026-04/leia.pdf</D:href><D:propstat><D:prop></D:prop></D:propstat></D:response>
</D:multistatus>"""

TABLE_PAGE = """<html><body><table><tr><th></th><th>Name</th></tr>
<tr><td>&nbsp;</td><td><a href="Empresas6.zip">Empresas6.zip</a></td><td>2026-04-09 07:31 </td><td>37M</td><td></td></tr>
</table></body></html>"""

PRE_PAGE = """<html><body><pre><a href="../">../</a>
<a href="Socios3.zip">Socios3.zip</a>      2026-03-02 11:15    1.5G
<a href="notes.txt">notes.txt</a>          2026-03-02 11:15    1K
</pre></body></html>"""

ROOT_PAGE = """<html><body><pre><a href="2026-03/">2026-03/</a> <a href="2026-04-15/">x</a> <a href="misc/">misc</a></pre></body></html>"""


def pages(spark):
    rows = [
        ("primary", "https://p.test/dav/c/2026-04/", DAV_PAGE),
        ("primary", "https://p.test/dav/c/2026-05/", "<html>not xml"),
        ("mirror", "https://m.test/c/2026-04/", TABLE_PAGE),
        ("mirror", "https://m.test/c/2026-03/", PRE_PAGE),
        ("mirror", "https://m.test/c/", ROOT_PAGE),
    ]
    return spark.createDataFrame(rows, "source string, url string, body string")


def test_webdav_manifest(spark):
    got = {r["name"]: r for r in listings.manifest_from_webdav(pages(spark)).collect()}
    assert set(got) == {"Empresas+1.zip", "Simples.zip"}
    e = got["Empresas+1.zip"]
    assert e["url"] == "https://p.test/dav/c/2026-04/Empresas+1.zip"
    assert (e["size_bytes"], e["last_modified"]) == (1000, dt.datetime(2026, 1, 1))
    assert got["Simples.zip"]["size_bytes"] is None and got["Simples.zip"]["grupo"] == "Simples"


def test_html_manifest_both_layouts(spark):
    got = {r["name"]: r for r in listings.manifest_from_html(pages(spark)).collect()}
    assert set(got) == {"Empresas6.zip", "Socios3.zip"}
    assert got["Empresas6.zip"]["url"] == "https://m.test/c/2026-04/Empresas6.zip"
    assert got["Empresas6.zip"]["size_bytes"] == 37 * 1024 ** 2
    assert got["Empresas6.zip"]["last_modified"] == dt.datetime(2026, 4, 9, 7, 31)
    assert (got["Socios3.zip"]["grupo"], got["Socios3.zip"]["partition"]) == ("Socios", 3)
    assert got["Socios3.zip"]["size_bytes"] == int(1.5 * 1024 ** 3)


def test_list_and_resolve(spark):
    labels = {(r[0], r[1]) for r in listings.list_snapshots(pages(spark)).collect()}
    assert labels == {("mirror", "2026-03"), ("mirror", "2026-04-15")}
    available = ["2031-02", "2031-05", "2031-09"]
    req = spark.createDataFrame([(None,), ("2031-05-20",), ("2030-07",)], "request string")
    got = {r["request"]: r["resolved"] for r in listings.resolve_requests(available, req).collect()}
    assert got == {None: "2031-09", "2031-05-20": "2031-05", "2030-07": None}
    days = spark.createDataFrame([("2032-06",)], "request string")
    got = listings.resolve_requests(["2032-06-03", "2032-06-21", "2032-05-30"], days).collect()[0]
    assert got["resolved"] == "2032-06-21" and got["snapshot_date"] == dt.date(2032, 6, 21)


def test_links_on_one_line_and_in_single_quotes(spark):
    body = """<pre><a href="Cnaes.zip">Cnaes.zip</a> 2026-02-03 04:05 2K <a href='Paises.zip'>Paises.zip</a> 2026-02-04 05:06 3K
<a class='x' href='Motivos.zip'>Motivos.zip</a> 2026-02-05 06:07 4K</pre>"""
    page = spark.createDataFrame([("mirror", "https://m.test/c/2026-02/", body)], "source string, url string, body string")
    got = {r["name"]: (r["size_bytes"], r["last_modified"]) for r in listings.manifest_from_html(page).collect()}
    assert got == {
        "Cnaes.zip": (2048, dt.datetime(2026, 2, 3, 4, 5)),
        "Paises.zip": (3072, dt.datetime(2026, 2, 4, 5, 6)),
        "Motivos.zip": (4096, dt.datetime(2026, 2, 5, 6, 7)),
    }


def test_snapshot_links_in_single_quotes(spark):
    body = "<a href='2026-02/'>2026-02/</a> <a class=\"d\" href=\"2026-03/\">2026-03/</a> <a href='notes.txt'>notes</a>"
    page = spark.createDataFrame([("mirror", "https://m.test/c/", body)], "source string, url string, body string")
    assert {r.snapshot_label for r in listings.list_snapshots(page).collect()} == {"2026-02", "2026-03"}
