"""Binding records of any inferred schema to a fixed one, by field names.

Schema inference depends on the records at hand: it sorts fields, leaves out
those that no record has, and types them by what it sees.  ``bind`` rebuilds
every struct field by field, which a cast does not do (it goes by position).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


def bind(records: DataFrame, schema: str | StructType) -> DataFrame:
    """``records`` with the columns, nested fields and types of ``schema``.

    Missing fields become null and further ones are left out.  Where a struct is
    expected but text is found, the text is read as JSON if it starts with a
    brace; any other text becomes the only field of a struct that has just one.
    A value that does not fit its type is an error.
    """
    wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    column = lambda name: F.col(f"`{name}`")
    return records.select(*[_field(column, records.schema, field) for field in wanted.fields])


def _field(get: Callable[[str], Column], found: StructType, field: StructField) -> Column:
    if field.name not in found.names:
        return F.lit(None).cast(field.dataType).alias(field.name)
    return _bound(get(field.name), found[field.name].dataType, field.dataType).alias(field.name)


def _bound(value: Column, found: DataType, wanted: DataType) -> Column:
    if isinstance(wanted, StructType) and isinstance(found, StructType):
        return F.when(value.isNotNull(), F.struct(*[_field(value.getField, found, field) for field in wanted.fields]))
    if isinstance(wanted, StructType) and isinstance(found, StringType):
        parsed = F.from_json(value, wanted, {"mode": "FAILFAST"})
        if len(wanted.fields) > 1:
            return parsed
        only = wanted.fields[0]
        return F.when(value.startswith("{"), parsed).when(value.isNotNull(), F.struct(value.cast(only.dataType).alias(only.name)))
    if isinstance(wanted, ArrayType) and isinstance(found, ArrayType):
        return F.transform(value, lambda item: _bound(item, found.elementType, wanted.elementType))
    return value.cast(wanted)
