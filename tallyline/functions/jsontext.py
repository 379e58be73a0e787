"""Canonical JSON text, built JVM-side so equal records give equal text.

Two forms are used:

- ``document_text``: a typed document (a row under a declared schema) rendered
  with keys sorted by code point at every level, ``', '`` and ``': '`` as the
  only white space outside strings, non-ASCII characters unescaped, nulls as
  ``null``, arrays in stored order, timestamps as ``yyyy-MM-dd HH:mm:ss`` and
  decimals in shortest plain form. The expression is generated from the schema,
  so it runs inside whole-stage code generation with no Python per row.
- ``value_text``: any JSON text re-serialised through Spark's variant type:
  keys sorted, no white space, Unicode unescaped, numbers without trailing
  fraction zeros. Text that is not one valid JSON value (duplicate keys
  included) gives NULL.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType, MapType,
    StringType, StructType, TimestampNTZType, TimestampType,
)

_INTEGRAL = ("ByteType", "ShortType", "IntegerType", "LongType")


def _quote_key(name: str) -> str:
    return json.dumps(name, ensure_ascii=False)


def json_string(col: Column) -> Column:
    """A string as a JSON string literal (quotes and escapes, Unicode kept)."""
    wrapped = F.to_json(F.array(col))
    return F.substring(wrapped, 2, F.length(wrapped) - 2)


def plain_decimal(col: Column) -> Column:
    """A decimal as text in shortest plain form: 250.00 gives 250, 100.10 gives 100.1."""
    text = col.cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def _render(col: Column, dtype: DataType, item_sep: str, kv_sep: str) -> Column:
    if isinstance(dtype, StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        parts = []
        for i, field in enumerate(fields):
            prefix = ("" if i == 0 else item_sep) + _quote_key(field.name) + kv_sep
            parts += [F.lit(prefix), _render(col.getField(field.name), field.dataType, item_sep, kv_sep)]
        body = F.concat(F.lit("{"), *parts, F.lit("}")) if parts else F.lit("{}")
        return F.when(col.isNull(), F.lit("null")).otherwise(body)
    if isinstance(dtype, ArrayType):
        elem_type = dtype.elementType
        rendered = F.transform(col, lambda x: _render(x, elem_type, item_sep, kv_sep))
        body = F.concat(F.lit("["), F.array_join(rendered, item_sep), F.lit("]"))
        return F.when(col.isNull(), F.lit("null")).otherwise(body)
    if isinstance(dtype, MapType):
        raise TypeError("maps have no canonical key order here; convert to a struct first")
    if isinstance(dtype, StringType):
        return F.when(col.isNull(), F.lit("null")).otherwise(json_string(col))
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        text = F.concat(F.lit('"'), F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit('"'))
        return F.when(col.isNull(), F.lit("null")).otherwise(text)
    if isinstance(dtype, DateType):
        text = F.concat(F.lit('"'), F.date_format(col, "yyyy-MM-dd"), F.lit('"'))
        return F.when(col.isNull(), F.lit("null")).otherwise(text)
    if isinstance(dtype, DecimalType):
        return F.coalesce(plain_decimal(col), F.lit("null"))
    if isinstance(dtype, BooleanType) or type(dtype).__name__ in _INTEGRAL:
        return F.coalesce(col.cast("string"), F.lit("null"))
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.coalesce(plain_decimal(col.cast(DecimalType(38, 10))), F.lit("null"))
    raise TypeError(f"no canonical JSON form for {dtype.simpleString()}")


def document_text(schema: StructType, item_sep: str = ", ", kv_sep: str = ": ") -> Column:
    """Canonical JSON text of every top-level column of a row under ``schema``."""
    row = F.struct(*[F.col(f"`{f.name}`") for f in schema.fields])
    return _render(row, schema, item_sep, kv_sep)


def value_as_text(value: Column, dtype: DataType) -> Column:
    """One value as it is written in ``document_text``."""
    return _render(value, dtype, ", ", ": ")


# A number with an exponent, and JSON text cut into strings, such numbers and what lies between them.
_EXPONENT = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?[eE][+-]?[0-9]+(?![0-9.eE+-])"
# What a text holds if it has such a number outside its strings; hexadecimal ids in strings do not match.
_MAY_HAVE_EXPONENT = r"[0-9][eE][+-]?[0-9]++(?=[\s,}\]]|$)"
_PIECES = rf'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|{_EXPONENT}|-?[0-9][0-9.]*|[^"0-9-]++|.'


def plain_numbers(text: Column) -> Column:
    """JSON text with numbers such as 1.5e3 written out (1500); strings stay as they are.

    A number that needs more than 20 digits before the point or 18 after it
    keeps its exponent.
    """
    def written_out(piece: Column) -> Column:
        exact = piece.try_cast(DecimalType(38, 18))
        same = exact.cast("double") == piece.try_cast("double")
        return F.when(piece.rlike(f"^{_EXPONENT}$") & same, plain_decimal(exact)).otherwise(piece)

    pieces = F.transform(F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0)), written_out)
    return F.when(text.rlike(_MAY_HAVE_EXPONENT), F.array_join(pieces, "")).otherwise(text)


def parsed_value(text: Column) -> Column:
    """One JSON value as a variant, equal for equal numbers; NULL if the text is not valid JSON."""
    return F.try_parse_json(plain_numbers(text))


def value_text(text: Column) -> Column:
    """Canonical text of one JSON value, or NULL if the text is not valid JSON."""
    return F.to_json(parsed_value(text))


def with_value(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, however often ``body`` uses it.

    A filter pushed below a projection substitutes each use of a projected
    column with its expression; binding the parsed JSON as a lambda argument
    keeps it to one parse per row wherever the expression ends up.
    """
    return F.transform(F.array(value), body)[0]


def evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column whose value is computed once per row, whatever is filtered later.

    Filters on an exploded column stay above it, so they do not repeat its expression.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def is_json_object(text: Column) -> Column:
    """True when valid JSON text holds an object."""
    return text.rlike(r"^\s*\{")
