"""Text rules for values shown on explorer pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it: Java's Unicode \s plus
# the ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, rf"(?U)^{_WS}+|{_WS}+$", "")


def drop_last(text: Column, n: int) -> Column:
    """Text without its last n characters (empty when shorter)."""
    return F.when(text.isNotNull(), F.substring(text, F.lit(1), F.greatest(F.length(text) - F.lit(n), F.lit(0))))


def drop_first(text: Column, n: int) -> Column:
    """Text without its first n characters."""
    return F.when(text.isNotNull(), F.substring(text, F.lit(n + 1), F.greatest(F.length(text) - F.lit(n), F.lit(0))))


# A plain decimal: optional sign, digits with an optional fraction (surrounding white space allowed).
_DECIMAL = rf"(?U)^{_WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){_WS}*$"
_INTEGER = rf"(?U)^{_WS}*[+-]?[0-9]+{_WS}*$"


def parse_decimal(text: Column) -> Column:
    """Plain decimal text as DOUBLE, else NULL (no exponents, NaN, infinities or separators)."""
    return F.when(text.rlike(_DECIMAL), strip(text).cast("double"))


def parse_integer(text: Column) -> Column:
    """Integer text as BIGINT, else NULL."""
    return F.when(text.rlike(_INTEGER), strip(text).try_cast("bigint"))


def sender_label(label: Column, address: Column) -> Column:
    """Readable sender label: NULL when empty, starting with 0x, or equal to the address."""
    s = strip(label)
    return F.when((s == "") | s.startswith("0x") | (s == address), F.lit(None)).otherwise(s)


def recipient_label(label: Column) -> Column:
    """Readable recipient label: NULL only when it starts with 0x (so it may be empty)."""
    s = strip(label)
    return F.when(s.startswith("0x"), F.lit(None)).otherwise(s)
