"""Text cleaning expressions.

Every function maps a Column to a Column with built-in Spark expressions,
so no row leaves the JVM to be cleaned.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.specs import SENTINEL_TOKENS

# Characters removed from both ends of a value: ASCII white space, the
# separator controls U+001C-U+001F, NEL, NBSP and the other Unicode spaces.
BLANK_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
BLANK_CHARACTERS_SQL = "||".join(f"chr({ord(c)})" for c in BLANK_CHARACTERS)
BLANK_CLASS_RE2 = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in BLANK_CHARACTERS) + "]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL.

    `trim` with an explicit character set strips without a regular
    expression, which matters when thirty columns are stripped per row.
    """
    return F.trim(col_of(c), F.lit(BLANK_CHARACTERS))


def strip_column(name: str) -> Column:
    """`strip_text` for a column of mostly clean values, several times as fast.

    A value whose first and last characters are visible ASCII is kept as it is, without a search for
    either among all blank characters.
    """
    text = F.col(name)
    first_visible = (text >= "!") & (text < "\x7f")
    last = F.substring(text, -1, 1)
    return F.when(first_visible & (last >= "!") & (last < "\x7f"), text).otherwise(strip_text(text))


def is_blank(c: Column | str) -> Column:
    """True when a value is NULL or made only of characters strip_text removes."""
    c = col_of(c)
    return c.isNull() | (strip_text(c) == "")


# '' and the placeholder tokens as one SQL array literal: building it from a
# single expression keeps the driver-side plan construction cheap.
_EMPTY_MARKERS_SQL = "array(" + ", ".join("'" + t.replace("'", "''") + "'" for t in ("", *SENTINEL_TOKENS)) + ")"


_LONGEST_MARKER = max(map(len, SENTINEL_TOKENS))


def _is_empty_marker(c: Column) -> Column:
    """Longer values, which are most, are not compared with the markers."""
    return (F.octet_length(c) <= _LONGEST_MARKER) & F.array_contains(F.expr(_EMPTY_MARKERS_SQL), c)


def nullify_sentinels(c: Column | str) -> Column:
    """'' and the exact placeholder tokens become NULL."""
    c = col_of(c)
    return F.when(~_is_empty_marker(c), c)


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def truncate_to_width(c: Column | str, width: int) -> Column:
    """First `width` characters; shorter values and NULL unchanged."""
    return F.substring(col_of(c), 1, width)


def scrub_control_chars(c: Column | str) -> Column:
    """Delete NUL; tab, LF and CR each become one space.

    Replacing each of them leaves other texts as they are; `translate` would build each anew, letter by letter.
    """
    c = F.replace(col_of(c), F.lit("\x00"), F.lit(""))
    for control in "\t\n\r":
        c = F.replace(c, F.lit(control), F.lit(" "))
    return c


def text_chain(c: Column | str, width: int | None, first_sentinel_step: bool = True, already_stripped: bool = False) -> Column:
    """The curated text rule: strip, sentinels, width, sentinels, controls, '' to NULL.

    Sentinels are tested before and after truncation, and control characters
    are scrubbed after truncation, so the order is part of the result. A
    sentinel that fits the width is found by the second test alone.

    All tests stand side by side. One after the other, each would name the
    whole rule before it twice, and a filter on the result, which moves below
    the projections, would double with every step.
    """
    text = col_of(c) if already_stripped else strip_text(c)
    cut = text if width is None else truncate_to_width(text, width)
    usable = ~_is_empty_marker(cut) & (~cut.startswith("\x00") | (F.replace(cut, F.lit("\x00"), F.lit("")) != ""))
    if first_sentinel_step and width is not None and width < _LONGEST_MARKER:
        usable = ~_is_empty_marker(text) & usable
    return F.when(usable, scrub_control_chars(cut))


def with_text_chain(df: DataFrame, widths: dict[str, int | None], first_sentinel_step: bool = True,
                    already_stripped: bool = False) -> DataFrame:
    """Apply the text chain to several columns, each stripped once in a projection of its own."""
    if not already_stripped:
        df = df.withColumns({c: strip_text(c) for c in widths})
    return df.withColumns({c: text_chain(c, w, first_sentinel_step, True) for c, w in widths.items()})


def default_required_text(c: Column | str) -> Column:
    """A missing required text becomes ''."""
    return F.coalesce(col_of(c), F.lit(""))


def _plain_letters() -> tuple[str, str]:
    """Letters with marks, and the letter that each becomes without them."""
    plain = {}
    for code in range(0xC0, 0x2000):
        first, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(map(unicodedata.combining, marks)):
            plain[chr(code)] = first
    return "".join(plain), "".join(plain.values())


def comparable_name(c: Column | str) -> Column:
    """A name without accents, in upper case, with single spaces between and around its words."""
    plain = F.translate(col_of(c), *_plain_letters())
    plain = F.upper(F.regexp_replace(plain, r"\p{M}+", ""))
    blanks = "[" + "".join(f"\\x{{{ord(b):x}}}" for b in BLANK_CHARACTERS) + "]+"
    return F.concat(F.lit(" "), F.regexp_replace(strip_text(plain), blanks, " "), F.lit(" "))
