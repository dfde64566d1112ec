"""Column expressions for cleaning code and name text.

Codes arrive as text typed by people and spreadsheets: padded with spaces or
tabs, carrying a spurious ``.0`` from a float round trip, or spelling a null
as ``nan``/``None``. Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that spreadsheet exports use for an empty code cell.
NULL_CODE_TEXTS = ("nan", "None", "")

# White space stripped from both ends of a text: space, tab, line feed,
# vertical tab, form feed and carriage return (the regular-expression \s set).
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    Plain ``trim`` only removes spaces; ``btrim`` with the white-space set
    does the same job as a regular expression at a fraction of the cost.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_code(c: str | Column) -> Column:
    """Strip white space, drop one trailing ``.0`` and null out empty tokens.

    Inner characters, leading zeros and length are kept, so a product code is
    never passed through a number.
    """
    stripped = F.regexp_replace(strip_ws(c), r"\.0$", "")
    return F.when(stripped.isin(*NULL_CODE_TEXTS), F.lit(None).cast("string")).otherwise(stripped)


def norm_level(c: str | Column) -> Column:
    """Product level (``VMP``, ``AMP`` …) trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def pad_code(c: str | Column, width: int = 15) -> Column:
    """Left-pad a code with ``0`` to ``width``; longer codes stay unchanged.

    ``lpad`` alone would truncate longer values.
    """
    col = _col(c)
    return F.when(F.length(col) >= width, col).otherwise(F.lpad(col, width, "0"))


def is_missing_text(c: str | Column) -> Column:
    """True for null or for text that is empty after trimming white space."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == "")


def upper_form(c: str | Column) -> Column:
    """Header style A: non-alphanumeric runs become ``_``; upper case."""
    s = F.regexp_replace(_col(c), r"[^A-Za-z0-9]+", "_")
    return F.upper(F.regexp_replace(s, r"^_+|_+$", ""))


def lower_form(c: str | Column) -> Column:
    """Header style B: lower case; white space, slashes, colons and brackets become ``_``."""
    s = F.regexp_replace(F.lower(_col(c)), r"[\s/:()\[\]]+", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def compact_form(c: str | Column) -> Column:
    """Header style C: lower case with only ASCII letters and digits kept."""
    return F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]", "")
