"""Date and timestamp expressions for registry and listing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import col_of, strip_text


def pad_left(c: Column, width: int, pad: str = "0") -> Column:
    """Left-pad to `width`; a longer value is kept whole (plain lpad would cut it)."""
    return F.when(F.length(c) < width, F.lpad(c, width, pad)).otherwise(c)


def _hyphenate(eight: Column) -> Column:
    return F.concat_ws("-", F.substring(eight, 1, 4), F.substring(eight, 5, 2), F.substring(eight, 7, 2))


def reshape_compact_dates(c: Column | str, already_stripped: bool = False) -> Column:
    """Compact YYYYMMDD text to 'YYYY-MM-DD' text, without a calendar check.

    NULL, blank or '0' give ''; one to eight ASCII digits are zero-padded to
    eight; anything else gives ''.
    """
    s = col_of(c) if already_stripped else strip_text(c)
    return (
        F.when(s.isNull() | (s == "") | (s == "0"), F.lit(""))
        .when(s.rlike("^[0-9]{1,8}$"), _hyphenate(F.lpad(s, 8, "0")))
        .otherwise(F.lit(""))
    )


def _real_iso_date(s: Column) -> Column:
    """DATE of an exactly 'YYYY-MM-DD' real date with year >= 1, else NULL."""
    ok = s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(s, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(s, "yyyy-MM-dd"))


def validate_iso_dates(c: Column | str) -> Column:
    """Ten-character 'YYYY-MM-DD' real calendar dates become DATE; else NULL."""
    return _real_iso_date(col_of(c))


def registry_date(c: Column | str) -> Column:
    """The loaders' date rule: reshape compact text, then validate it."""
    return validate_iso_dates(reshape_compact_dates(c))


def with_registry_dates(df: DataFrame, cols: list[str] | tuple[str, ...], already_stripped: bool = False) -> DataFrame:
    """The loaders' date rule over several columns, one projection per step."""
    cols = list(cols)
    if not already_stripped:
        df = df.withColumns({c: strip_text(c) for c in cols})
    df = df.withColumns({c: reshape_compact_dates(c, already_stripped=True) for c in cols})
    return df.withColumns({c: validate_iso_dates(c) for c in cols})


def flexible_date(c: Column | str) -> Column:
    """Compact or ISO date text with a calendar check, as in the one-pass clean.

    NULL or '' give NULL; 'YYYY-MM-DD' shaped text is kept if it is a real
    date; otherwise zero-padded eight ASCII digits other than 00000000 form
    the date.
    """
    s = strip_text(c)
    iso_shaped = (F.length(s) == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
    padded = pad_left(s, 8)
    compact_ok = padded.rlike("^[0-9]{8}$") & (padded != "00000000")
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("date"))
        .when(iso_shaped, _real_iso_date(s))
        .when(compact_ok, _real_iso_date(_hyphenate(padded)))
    )


def snapshot_date(label: Column | str) -> Column:
    """A 'YYYY-MM' label is its month's first day; 'YYYY-MM-DD' is that day."""
    s = col_of(label)
    return (
        F.when(s.rlike("^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd"))
        .when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    )


def _ntz(s: Column, fmt: str) -> Column:
    """Parse to TIMESTAMP_NTZ, NULL when the text does not fit `fmt`."""
    return F.when(F.try_to_timestamp(s, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(s, F.lit(fmt)))


def listing_timestamp(c: Column | str) -> Column:
    """Listing time text to TIMESTAMP_NTZ.

    Accepts 'Thu, 01 Jan 2026 00:00:00 GMT' (weekday not checked, zone name
    dropped without a shift), 'yyyy-MM-dd HH:mm' and 'yyyy-MM-ddTHH:mm'.
    """
    s = strip_text(c)
    http = F.regexp_extract(s, r"^[A-Za-z]{3}, ([0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) [A-Za-z]+$", 1)
    minute = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$")
    minute_t = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$")
    return (
        F.when(http != "", _ntz(http, "dd MMM yyyy HH:mm:ss"))
        .when(minute, _ntz(s, "yyyy-MM-dd HH:mm"))
        .when(minute_t, _ntz(F.regexp_replace(s, "T", " "), "yyyy-MM-dd HH:mm"))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded half to even; negative allowed."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.bround(micros.cast("decimal(38,6)") / F.lit(1_000_000), 0).cast("int")
