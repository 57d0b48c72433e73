"""Text predicates and sort keys used by the data grid and the form checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_ignore_case(col: str | Column, needle: str) -> Column:
    """Case-blind substring test (Unicode lower case, no trimming); null stays null."""
    return F.lower(_c(col)).contains(needle.lower())


def utf16_length(col: str | Column) -> Column:
    """Length in UTF-16 code units, as a browser counts it: characters outside
    the Basic Multilingual Plane count two."""
    return (F.octet_length(F.encode(_c(col), "UTF-16BE")) / 2).cast("int")


def trim_whitespace(col: str | Column) -> Column:
    """Strip leading and trailing white space of any kind, not only blanks."""
    return F.regexp_replace(_c(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


# Width of the length field that encodes a digit run in a natural sort key.
_DIGIT_RUN_WIDTH = 10


def natural_sort_key(col: str | Column) -> Column:
    """A string whose byte order is the grid's natural order of ``col``.

    Text is lower-cased; each run of ASCII digits becomes ``0``, its length
    without leading zeros (fixed width) and the stripped digits, so runs compare
    by numeric value while a run still sorts where a digit character would.
    """
    tokens = F.regexp_extract_all(F.lower(_c(col)), F.lit(r"([0-9]+|[^0-9]+)"), 1)

    def encode(tok: Column) -> Column:
        stripped = F.regexp_replace(tok, r"^0+", "")
        width = F.lpad(F.length(stripped).cast("string"), _DIGIT_RUN_WIDTH, "0")
        return F.when(tok.rlike(r"^[0-9]"), F.concat(F.lit("0"), width, stripped)).otherwise(tok)

    return F.when(_c(col).isNotNull(), F.array_join(F.transform(tokens, encode), ""))
