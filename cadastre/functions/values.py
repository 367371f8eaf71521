"""Keys, amounts, codes and archive names as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.functions.dates import pad_left
from cadastre.functions.text import col_of, strip_text
from cadastre.specs import (
    MEMBER_HINTS,
    PORTE_LABELS,
    SHARDED_GROUPS,
    SITUACAO_LABELS,
    TIPO_UNIDADE_LABELS,
    TIPO_UNIDADE_UNKNOWN,
)


def parse_comma_decimal(c: Column | str) -> Column:
    """Comma-decimal text to decimal(18,2), rounded half away from zero.

    Thousands separators are not understood, so '1.234,56' is NULL, as is
    anything that is not a plain number or does not fit 18 digits.
    """
    s = strip_text(F.replace(col_of(c), F.lit(","), F.lit(".")))
    plain = s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(plain, s.try_cast("decimal(18,2)"))


def pad_key(c: Column | str, width: int = 8) -> Column:
    """Strip and left-pad with zeros; padding never shortens."""
    return pad_left(strip_text(c), width)


def compose_full_key(basico: Column | str, ordem: Column | str, dv: Column | str) -> Column:
    """14-character establishment key; NULL if any part is NULL."""
    return F.concat(pad_key(basico, 8), pad_key(ordem, 4), pad_key(dv, 2))


def format_full_key(c: Column | str) -> Column:
    """Mask a full key as XX.XXX.XXX/XXXX-XX."""
    k = col_of(c)
    return F.concat(
        F.substring(k, 1, 2), F.lit("."), F.substring(k, 3, 3), F.lit("."), F.substring(k, 6, 3),
        F.lit("/"), F.substring(k, 9, 4), F.lit("-"), F.substring(k, 13, 2),
    )


def _label(c: Column, labels: dict[str, str], otherwise: Column) -> Column:
    expr = None
    for code, text in labels.items():
        expr = F.when(c == code, F.lit(text)) if expr is None else expr.when(c == code, F.lit(text))
    return expr.otherwise(otherwise)


def porte_label(c: Column | str) -> Column:
    c = col_of(c)
    return _label(c, PORTE_LABELS, c)


def tipo_unidade_label(c: Column | str) -> Column:
    return _label(col_of(c), TIPO_UNIDADE_LABELS, F.lit(TIPO_UNIDADE_UNKNOWN))


def situacao_label(c: Column | str) -> Column:
    c = col_of(c)
    return _label(c, SITUACAO_LABELS, c)


_SHARD_PATTERN = "^(" + "|".join(SHARDED_GROUPS) + ")([0-9]+)$"


def archive_stem(name: Column | str) -> Column:
    return F.replace(col_of(name), F.lit(".zip"), F.lit(""))


def archive_group(name: Column | str) -> Column:
    """Group of an archive name: the shard word of a sharded group, else the stem."""
    stem = archive_stem(name)
    return F.when(stem.rlike(_SHARD_PATTERN), F.regexp_extract(stem, _SHARD_PATTERN, 1)).otherwise(stem)


def archive_partition(name: Column | str) -> Column:
    """Shard number of a sharded group's archive, else NULL."""
    stem = archive_stem(name)
    return F.when(stem.rlike(_SHARD_PATTERN), F.regexp_extract(stem, _SHARD_PATTERN, 2).try_cast("int"))


def member_group(name: Column | str) -> Column:
    """Group named by the first hint found in the upper-cased member name."""
    up = F.upper(col_of(name))
    expr = None
    for hint, group in MEMBER_HINTS:
        cond = up.contains(hint)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr


def size_bytes(c: Column | str) -> Column:
    """Listing size text ('486M', '1.5G', '1024') to bytes, truncated toward zero."""
    s = strip_text(c)
    m = F.regexp_extract(s, r"^([0-9]+\.?[0-9]*|\.[0-9]+)[ \t]*([KkMmGg]?)$", 1)
    unit = F.upper(F.regexp_extract(s, r"^([0-9]+\.?[0-9]*|\.[0-9]+)[ \t]*([KkMmGg]?)$", 2))
    factor = (
        F.when(unit == "K", F.lit(1024))
        .when(unit == "M", F.lit(1024 ** 2))
        .when(unit == "G", F.lit(1024 ** 3))
        .otherwise(F.lit(1))
    ).cast("decimal(38,0)")
    n = m.try_cast("decimal(38,10)")
    return F.when((m != "") & n.isNotNull(), F.floor(n * factor).try_cast("bigint"))


SNAPSHOT_LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$"


def last_path_segment(c: Column | str) -> Column:
    """Last non-empty segment of a path or URL."""
    trimmed = F.regexp_replace(col_of(c), "/+$", "")
    return F.substring_index(trimmed, "/", -1)


def percent_decode(c: Column | str) -> Column:
    """Percent-decode as UTF-8 keeping '+' as '+'; the raw text if decoding fails."""
    c = col_of(c)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)
