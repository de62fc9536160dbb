"""Type checks and typed reads on parsed JSON (VARIANT) values.

Landed bodies are parsed once, as whole documents; malformed text becomes NULL.  The helpers below test the JSON type of a value the way a strict
decoder would: a number written as text is not a number, and an integer is
a JSON number without fraction or exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def documents(text: Column | str) -> Column:
    """The JSON value of a text as an array of one; empty when the text is anything but one value.

    The parser stops after the first value, so the text is put into an object,
    before a key that follows from its hash.  Text behind the value then breaks the
    object, hides that key or brings further ones.  One parse settles it all.
    """
    body = F.col(text) if isinstance(text, str) else text
    end = F.concat(F.lit("end "), F.xxhash64(body).cast("string"))
    held = as_map(F.try_parse_json(F.concat(F.lit('{"":'), body, F.lit(',"'), end, F.lit('":0}'))))
    alone = F.filter(F.array(held), lambda m: (F.size(m) == 2) & F.map_contains_key(m, end))
    return F.transform(alone, lambda m: F.try_element_at(m, F.lit("")))


def parse(text: Column | str) -> Column:
    """The text's JSON value; NULL when it is not exactly one, with white space around it at most."""
    return F.get(documents(text), F.lit(0))


def is_document(text: Column | str) -> Column:
    """Whether a text is exactly one JSON value."""
    return F.size(documents(text)) == 1


def kind(v: Column) -> Column:
    """Schema text of a variant: BIGINT, DOUBLE, DECIMAL(p,s), STRING, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(F.left(kind(v), F.lit(3)).isin("BIG", "DOU", "FLO", "DEC"), F.lit(False))  # BIGINT to DECIMAL(p,s)


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v) == "BIGINT", F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(kind(v) == "BOOLEAN", F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    return v.isNull() | F.coalesce(kind(v) == "VOID", F.lit(False))


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as a variant (NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def as_map(v: Column) -> Column:
    """Object as MAP<STRING, VARIANT>; NULL when v is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """Array as ARRAY<VARIANT>; NULL when v is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def number(v: Column) -> Column:
    """The value as DOUBLE when it is a JSON number, else NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def integer(v: Column) -> Column:
    """The value as BIGINT when it is a JSON integer, else NULL."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def string(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def boolean(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))
