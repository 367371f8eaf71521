"""Vectors for the column rules: text, dates, amounts and keys."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadastre.functions import dates, text, values
from cadastre.session import METHOD_BYTES
from cadastre.tables import read_table


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw, expected", [
    ("  abc\t", "abc"), ("\x1c\xa0x y　", "x y"), ("   ", ""), (None, None), ("a\x00 ", "a\x00"),
    (" Ção\n", "Ção"),
])
def test_strip_text(spark, raw, expected):
    assert one(spark, text.strip_text, raw) == expected
    if expected is not None:
        assert one(spark, text.strip_text, expected) == expected


@pytest.mark.parametrize("raw, expected", [
    ("", None), ("nan", None), ("<NA>", None), ("n/a", None), (" NULL", " NULL"), ("Nan", "Nan"),
    ("Empresa SA", "Empresa SA"), (None, None),
])
def test_nullify_sentinels(spark, raw, expected):
    assert one(spark, text.nullify_sentinels, raw) == expected


def test_scrub_and_truncate(spark):
    assert one(spark, text.scrub_control_chars, "a\x00b\tc\r\nd") == "ab c  d"
    assert one(spark, lambda c: text.truncate_to_width(c, 3), "ÁÉÍÓ") == "ÁÉÍ"


@pytest.mark.parametrize("raw, width, first, expected", [
    ("NAO", 2, True, None),       # cut to 'NA', a token, so NULL
    ("Nan", 55, True, "Nan"),     # not an exact token
    ("\x00", 10, True, None),     # a lone NUL scrubs to ''
    ("NULL", 2, False, "NU"),     # without the first sentinel step
    (" a\tb ", 10, True, "a b"),
])
def test_text_chain(spark, raw, width, first, expected):
    assert one(spark, lambda c: text.text_chain(c, width, first), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("20230115", "2023-01-15"), ("00000000", "0000-00-00"), ("", ""), ("0", ""), (None, ""),
    ("230115", "0023-01-15"), ("2023-01-15", ""), ("202301151", ""), (" 20230230 ", "2023-02-30"),
])
def test_reshape_compact_dates(spark, raw, expected):
    assert one(spark, dates.reshape_compact_dates, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("20230115", dt.date(2023, 1, 15)), ("20230230", None), ("00000115", None), ("202301151", None),
    ("2023-01-15", None), ("20240229", dt.date(2024, 2, 29)), ("230115", dt.date(23, 1, 15)), ("00000000", None),
])
def test_registry_date(spark, raw, expected):
    assert one(spark, dates.registry_date, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("20230115", dt.date(2023, 1, 15)), ("2023-01-15", dt.date(2023, 1, 15)), ("230115", dt.date(23, 1, 15)),
    ("00000000", None), ("20231345", None), ("", None), (None, None),
])
def test_flexible_date(spark, raw, expected):
    assert one(spark, dates.flexible_date, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("1234,56", Decimal("1234.56")), ("1000", Decimal("1000.00")), ("", None), ("1.234,56", None),
    ("000000010000,00", Decimal("10000.00")), ("2,675", Decimal("2.68")), ("abc", None),
    ("99999999999999999,00", None), ("-1,005", Decimal("-1.01")),
])
def test_parse_comma_decimal(spark, raw, expected):
    assert one(spark, values.parse_comma_decimal, raw) == expected


def test_keys(spark):
    assert one(spark, lambda c: values.pad_key(c, 8), "191") == "00000191"
    assert one(spark, lambda c: values.pad_key(c, 8), " 12345678 ") == "12345678"
    assert one(spark, lambda c: values.pad_key(c, 8), "123456789") == "123456789"
    df = spark.createDataFrame([("191", "1", "7"), ("123456789", "1", "7"), (None, "1", "7")], "b string, o string, d string")
    got = [r[0] for r in df.select(values.compose_full_key("b", "o", "d")).collect()]
    assert got == ["00000191000107", "123456789000107", None]
    assert one(spark, values.format_full_key, "12345678000195") == "12.345.678/0001-95"


def test_labels(spark):
    df = spark.createDataFrame([("02", "1", "05"), ("99", None, None), (" 02", "3", "01")], "s string, t string, p string")
    got = df.select(values.situacao_label("s"), values.tipo_unidade_label("t"), values.porte_label("p")).collect()
    assert [tuple(r) for r in got] == [
        ("Ativa", "Matriz", "Demais"), ("99", "Desconhecido", None), (" 02", "Desconhecido", "Micro Empresa"),
    ]


@pytest.mark.parametrize("name, grupo, part", [
    ("Empresas10.zip", "Empresas", 10), ("Simples.zip", "Simples", None), ("Socios.zip", "Socios", None),
    ("Estabelecimentos3.zip", "Estabelecimentos", 3), ("Cnaes.zip", "Cnaes", None),
])
def test_archive_names(spark, name, grupo, part):
    assert one(spark, values.archive_group, name) == grupo
    assert one(spark, values.archive_partition, name) == part


@pytest.mark.parametrize("member, grupo", [
    ("K3241.K03200Y0.D40113.EMPRECSV", "Empresas"), ("F.K03200$Z.D40113.NATJUCSV", "Naturezas"),
    ("x.QUALSCSV", "Qualificacoes"), ("readme.txt", None),
])
def test_member_group(spark, member, grupo):
    assert one(spark, values.member_group, member) == grupo


@pytest.mark.parametrize("raw, expected", [
    ("2G", 2 * 1024 ** 3), ("1.5M", 1572864), ("100m", 100 * 1024 ** 2), ("1024", 1024), ("", None),
    ("-", None), ("abc", None), ("1.2.3M", None), (" 486M ", 486 * 1024 ** 2),
])
def test_size_bytes(spark, raw, expected):
    assert one(spark, values.size_bytes, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("Thu, 01 Jan 2026 00:00:00 GMT", dt.datetime(2026, 1, 1)), ("2026-04-15 10:30", dt.datetime(2026, 4, 15, 10, 30)),
    ("2026-04-15T10:30", dt.datetime(2026, 4, 15, 10, 30)), ("junk", None), ("", None),
])
def test_listing_timestamp(spark, raw, expected):
    assert one(spark, dates.listing_timestamp, raw) == expected


def test_tables_are_read_with_a_limit_on_generated_methods(spark, sf0001):
    session = spark.newSession()
    session.conf.unset(METHOD_BYTES)
    read_table(session, sf0001, "company_rows")
    assert session.conf.get(METHOD_BYTES) == "8000"


def test_columns_are_stripped_like_texts(spark):
    from cadastre.functions.text import BLANK_CHARACTERS, strip_column, strip_text

    ends = ["", "a", "!", "~", "é", "\x7f", "\x00", *BLANK_CHARACTERS]
    rows = [(left + middle + right,) for left in ends for middle in ("", "x y") for right in ends] + [(None,)]
    df = spark.createDataFrame(rows, "t string")
    assert df.filter(~strip_column("t").eqNullSafe(strip_text("t"))).count() == 0
