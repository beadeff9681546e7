"""Struct types inferred from JSON objects, and fields that may or may not be in them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

# Quoted names, which stay as they are, and the parts of an inferred schema that a column can't have.
_SCHEMA_PARTS = re.compile(r"`(?:[^`]|``)*`|OBJECT<>|OBJECT<|\bVOID\b(?!:)")
_COLUMN_TYPES = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "VARIANT"}


def inferred_type(rows: DataFrame, col: str) -> str:
    """SQL text of a struct type that holds all objects of variant column ``col``.

    Every task infers the type of its own rows, and the types are then merged; only the result
    reaches the driver. A field whose values have no common type, or are all null, becomes a
    variant. Without any object the type has no fields.
    """
    found = rows.agg(F.schema_of_variant_agg(F.col(col))).first()[0]
    if not found or not found.startswith("OBJECT<") or found == "OBJECT<>":
        return "STRUCT<>"
    return _SCHEMA_PARTS.sub(lambda part: _COLUMN_TYPES.get(part[0], part[0]), found)


def field_or_null(rows: DataFrame, path: str, kind: str) -> Column:
    """The nested field at dotted ``path`` as ``kind``; null where it is missing or doesn't fit."""
    first, *names = path.split(".")
    value, at = F.col(first), rows.schema[first].dataType
    for done, name in enumerate(names):
        if isinstance(at, VariantType):
            return F.try_variant_get(value, "$." + ".".join(names[done:]), kind)
        if not isinstance(at, StructType) or name not in at.names:
            return F.lit(None).cast(kind)
        value, at = value[name], at[name].dataType
    if isinstance(at, VariantType):
        return F.try_variant_get(value, "$", kind)
    if isinstance(at, (ArrayType, MapType, StructType)):
        return F.to_json(value) if kind == "string" else F.lit(None).cast(kind)
    return value.try_cast(kind)
