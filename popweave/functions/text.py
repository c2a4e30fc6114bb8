"""Column expressions that reproduce the JDK string rules the jobs depend on.

Every function here returns a ``Column`` built from Spark's own SQL functions,
so parsing stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's String.trim() strips from both ends: every code point
# from U+0000 to U+0020 (space, tab, line ends, vertical tab and the other
# control characters). U+00A0 and U+FEFF are not in the set.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

# A number Long.parseLong accepts: an optional sign, then ASCII digits only.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"

# The same, or with its digits grouped in threes by commas.
GROUPED_LONG_PATTERN = r"\A[+-]?(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)\z"

# A field in quotes, with nothing but spaces and tabs around them, and one without.
# Inside quotes, two of them stand for one. No part of the patterns gives back what it
# has matched, so the time for a line grows with its length only.
QUOTED_FIELD = r'[ \t]*+"[^"]*+(?:""[^"]*+)*+"[ \t]*+'
BARE_FIELD = r'[ \t]*+(?:[^", \t][^,]*+)?+'
ANY_FIELD = f"(?:{QUOTED_FIELD}|{BARE_FIELD})"

# Field separators of the three parse policies.
COMMA = ","
COMMA_AND_SPACES = ", *"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, as ``String.trim()`` does.

    ``F.trim`` removes only spaces, so tabs and control characters would stay.
    """
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def parse_long(c: Column | str) -> Column:
    """``Long.parseLong`` semantics: the value, or null when the text is not a
    signed 64-bit integer written with ASCII digits.

    ``try_cast`` alone would accept surrounding white space and decimals, so the
    pattern guards it; overflow makes ``try_cast`` return null.
    """
    c = _col(c)
    return F.when(c.rlike(LONG_PATTERN), c.try_cast("long"))


def split_limited(c: Column | str, separator: str, limit: int) -> Column:
    """``String.split(separator, limit)`` with a positive limit: at most
    ``limit`` fields, the last one keeping the rest; empty fields are kept."""
    return F.split(_col(c), separator, limit)


def split_dropping_trailing(c: Column | str, separator: str, limit: int = -1) -> Column:
    """``String.split(separator)`` as the JDK does it: empty fields at the end
    are dropped, an empty text gives one empty field, and a text made only of
    separators gives no field at all.

    With ``limit`` > 0 only the first ``limit - 1`` fields are separated and the
    last element holds the rest; the leading fields and the field count (as far
    as it is below ``limit``) are the same as those of the unlimited split.

    The two separators the parsers use avoid regular expressions per row: a
    comma is split on directly, and a comma with the spaces after it is first
    collapsed to a bare comma (only in lines that hold ", "), which leaves
    every field unchanged. Trailing separators are then trimmed off.
    """
    c = _col(c)
    if separator == COMMA_AND_SPACES:
        text = F.when(F.instr(c, ", ") > 0, F.regexp_replace(c, ", +", ",")).otherwise(c)
        return _split_trimmed(c, F.rtrim(text, F.lit(",")), COMMA, limit)
    if separator == COMMA:
        return _split_trimmed(c, F.rtrim(c, F.lit(",")), COMMA, limit)
    stripped = F.regexp_replace(c, f"(?:{separator})+\\z", "")
    return _split_trimmed(c, stripped, separator, limit)


def _split_trimmed(original: Column, stripped: Column, separator: str, limit: int) -> Column:
    """Split ``stripped`` (the text without trailing separators); a non-empty
    line made only of separators has no fields."""
    return F.when((stripped == "") & (original != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, separator, limit)
    )


def field(fields: Column, index: int, default: str | int | None = None) -> Column:
    """Element ``index`` (0-based) of a field list, or ``default`` when the
    list is shorter."""
    value = F.get(fields, index)
    return value if default is None else F.coalesce(value, F.lit(default))


def join_fields(separator: str, *columns: Column | str) -> Column:
    """``String.join`` over the columns, each written with ``String.valueOf``:
    a null becomes the four letters ``null`` so fields never shift."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in columns]
    return F.concat_ws(separator, *parts)


def quoted_fields(c: Column | str, count: int) -> Column:
    """The first ``count`` fields of a comma-separated line in which quoted fields may
    hold commas. Null if the line has fewer fields, or if any quoted field, also a later
    one, does not end at its closing quote."""
    c = _col(c)
    pattern = r"\A" + ",".join([f"({ANY_FIELD})"] * count) + f"(?:,{ANY_FIELD})*+\\z"
    parts = [F.btrim(F.regexp_extract(c, pattern, i + 1), F.lit(" \t")) for i in range(count)]
    plain = [F.when(p.startswith('"'), F.replace(p.substr(F.lit(2), F.length(p) - 2), F.lit('""'), F.lit('"'))).otherwise(p) for p in parts]
    return F.when(c.rlike(pattern), F.array(*plain))


def parse_grouped_long(c: Column | str) -> Column:
    """``parse_long`` that also takes digits grouped in threes by commas."""
    c = _col(c)
    return F.when(c.rlike(GROUPED_LONG_PATTERN), parse_long(F.replace(c, F.lit(","), F.lit(""))))
