"""Tables from raw JSON records whose fields nobody declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from forgemetrics.functions.records import complete_value, object_fields


def _column_type(found: DataType) -> DataType:
    """The column type for a merged JSON type: fractions are doubles, and what is of several
    types, or null in every record, is text."""
    if isinstance(found, StructType):
        return StructType([StructField(f.name, _column_type(f.dataType)) for f in found])
    if isinstance(found, ArrayType):
        return ArrayType(_column_type(found.elementType))
    if isinstance(found, DecimalType):
        # Whole numbers beyond 64 bits keep their digits.
        return StringType() if found.precision > 18 and found.scale == 0 else DoubleType()
    return StringType() if isinstance(found, (VariantType, NullType)) else found


def infer_schema(records: DataFrame, column: str) -> StructType:
    """One schema for all JSON objects in ``records[column]``, fields in alphabetical order.

    A field that any object has is there, with a type that holds its values in all of them. Only
    the merged types are shuffled, so no list of records is gathered anywhere. Texts that are no
    complete object are ignored.
    """
    fields = records.select(F.explode(object_fields(complete_value(column))).alias("field", "value"))
    merged = fields.groupBy("field").agg(F.schema_of_variant_agg("value").alias("type")).collect()
    types = {r["field"]: DataType.fromDDL(r["type"].replace("OBJECT<", "STRUCT<")) for r in merged}
    return StructType([StructField(name, _column_type(types[name])) for name in sorted(types)])


def _value(held: Column, kind: DataType) -> Column:
    if isinstance(kind, (LongType, DoubleType, BooleanType, StringType)):
        return F.try_variant_get(held, "$", kind.simpleString())
    return F.from_json(F.to_json(held), kind)


def parse_inferred(records: DataFrame, column: str) -> DataFrame:
    """``records`` with a column for every field of the JSON objects in ``column``, which goes.

    Fields are null where an object lacks them, and all are where the text is no complete object.
    Names that other columns have, or that differ in case only, get a number behind them.
    """
    schema = infer_schema(records, column)
    kept = [c for c in records.columns if c != column]
    held = object_fields(complete_value(column))
    rows = records.select(*kept, held.alias("fields held")) if schema.fields else records.select(*kept)
    taken, values = {c.lower() for c in kept}, []
    for field in schema:
        name, number = field.name, 2
        while name.lower() in taken:
            name, number = f"{field.name}_{number}", number + 1
        taken.add(name.lower())
        values.append(_value(F.try_element_at("fields held", F.lit(field.name)), field.dataType).alias(name))
    return rows.select(*kept, *values)


def schema_fields(schema: DataType, prefix: str = "") -> list[tuple[str, str, bool]]:
    """Leaf fields of a schema as ``(path, type, nullable)``; array elements are ``path[]``."""
    out: list[tuple[str, str, bool]] = []
    if isinstance(schema, StructType):
        for f in schema.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            if isinstance(f.dataType, (StructType, ArrayType)):
                out.append((path, f.dataType.simpleString(), f.nullable))
                out.extend(schema_fields(f.dataType, path))
            else:
                out.append((path, f.dataType.simpleString(), f.nullable))
    elif isinstance(schema, ArrayType):
        out.extend(schema_fields(schema.elementType, prefix + "[]"))
    return out
