"""JSON documents as Spark variants.

A landed body is parsed once into a VARIANT; paths are then read from the
binary form without re-parsing.  Variants keep JSON's own types, so a
string where an object belongs, a number where a string belongs and a null
element inside an array can each be told apart exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column) -> Column:
    """Parse JSON text to a variant; null when the text is not valid JSON.

    The parser stops at the end of the first value and ignores what follows,
    so the body is parsed as the first of two array elements: the second is
    only found when the body is one value and nothing more.  It is the body's
    own digest, which no body can hold.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == F.md5(body)) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def starts_with_brace(body: Column, brace: str) -> Column:
    """True when the first non-blank character of ``body`` is ``brace``."""
    return F.regexp_like(body, F.lit("^[ \\t\\n\\r]*\\" + brace))


def is_json_object_text(body: Column, doc: Column) -> Column:
    """``body`` parsed (as ``doc``) and its root is a JSON object."""
    return doc.isNotNull() & starts_with_brace(body, "{")


def is_json_array_text(body: Column, doc: Column) -> Column:
    """``body`` parsed (as ``doc``) and its root is a JSON array."""
    return doc.isNotNull() & starts_with_brace(body, "[")


def get(doc: Column, path: str) -> Column:
    """Variant at ``path``; null when a step is absent or not an object."""
    return F.try_variant_get(doc, path, "variant")


def get_as(doc: Column, path: str, dtype: str) -> Column:
    """Value at ``path`` cast to ``dtype``; null when absent, null or not castable."""
    return F.try_variant_get(doc, path, dtype)


def type_of(v: Column) -> Column:
    """JSON type name of a variant: OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID..."""
    return F.schema_of_variant(v)


def present(v: Column) -> Column:
    """The variant exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """The variant is a JSON object (false for null or absent)."""
    return F.coalesce(F.startswith(type_of(v), F.lit("OBJECT")), F.lit(False))


def is_array(v: Column) -> Column:
    """The variant is a JSON array (false for null or absent)."""
    return F.coalesce(F.startswith(type_of(v), F.lit("ARRAY")), F.lit(False))


def string_value(v: Column) -> Column:
    """The variant's text when it is a JSON string, else null."""
    return F.when(type_of(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def elements(v: Column) -> Column:
    """The variant's elements as ``array<variant>``; null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def number_value(v: Column) -> Column:
    """The variant as a whole number when it is a JSON number, else null."""
    return F.when(F.regexp_like(type_of(v), F.lit("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")), F.try_variant_get(v, "$", "bigint"))
