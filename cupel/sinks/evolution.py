"""Schema evolution: conform incoming rows to a stored table as source fields are added or removed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from cupel.errors import IncompatibleSchemaError
from cupel.events import AS_TEXT
from cupel.functions.columns import quoted
from cupel.functions.conversion import convert

# Maximum number of decimal digits for each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def widen_type(stored: DataType, incoming: DataType, path: str = "") -> DataType:
    """Recursively merge new fields from the incoming type into the stored type.

    Stored fields keep their types, since their files are not rewritten. Field names are matched
    case-insensitively, as in Spark SQL.

    Raises:
        IncompatibleSchemaError: if an incoming field cannot be upcast to its stored type.
    """
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        fields = _fields_by_name(stored)
        for name, field in _fields_by_name(incoming).items():
            if name in fields:
                field_path = f"{path}.{field.name}" if path else field.name
                merged_type = widen_type(
                    fields[name].dataType, field.dataType, field_path
                )
                fields[name] = StructField(fields[name].name, merged_type)
            else:
                fields[name] = field
        return StructType(list(fields.values())).toNullable()
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(widen_type(stored.elementType, incoming.elementType, path))
    if not _can_upcast(stored, incoming):
        raise IncompatibleSchemaError(
            f"{path} is stored as {stored.simpleString()} but arrives as {incoming.simpleString()}"
        )
    return stored


def find_common_type(dtypes: Sequence[DataType], path: str) -> DataType:
    """Find a field's common type across the files of one load, regardless of their order.

    Raises:
        IncompatibleSchemaError: unless the types differ only in nested fields, or in numeric types
            that can all be upcast to one of them.
    """
    if all(isinstance(dtype, StructType) for dtype in dtypes):
        fields_by_name = defaultdict(list)
        for field in (field for dtype in dtypes for field in dtype):
            fields_by_name[field.name.lower()].append(field)
        merged = StructType()
        for name, fields in fields_by_name.items():
            merged.add(
                fields[0].name,
                find_common_type([f.dataType for f in fields], f"{path}.{name}"),
            )
        return merged
    if all(isinstance(dtype, ArrayType) for dtype in dtypes):
        return ArrayType(
            find_common_type([dtype.elementType for dtype in dtypes], path)
        )
    distinct_types = dict(
        sorted({dtype.simpleString(): dtype for dtype in dtypes}.items())
    )
    for dtype in distinct_types.values():
        can_widen = len(distinct_types) == 1 or isinstance(dtype, NumericType)
        if can_widen and all(_can_upcast(dtype, other) for other in dtypes):
            return dtype
    raise IncompatibleSchemaError(
        f"{path} arrives as {' and as '.join(distinct_types)}"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to a schema from ``widen_type``, filling missing fields with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *_conform_fields(lambda name: F.col(quoted(name)), df.schema, schema)
    )


def cast_conflicts_to_text(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Cast each column that ``widen_type`` would reject to a string column ``<name>_as_text``."""
    columns = defaultdict(list)
    for field in df.schema:
        name, value = field.name, F.col(quoted(field.name))
        try:
            widen_type(stored_schema, StructType([field]))
        except IncompatibleSchemaError:
            name, value = name + AS_TEXT, convert(value, field.dataType, StringType())
        columns[name].append(value)
    return df.select(
        *[F.coalesce(*values).alias(name) for name, values in columns.items()]
    )


def _can_upcast(stored: DataType, incoming: DataType) -> bool:
    if stored.simpleString() == incoming.simpleString() or isinstance(
        incoming, NullType
    ):
        return True
    if isinstance(stored, StringType):
        return isinstance(incoming, NumericType | BooleanType)
    if isinstance(stored, DoubleType):
        return isinstance(incoming, IntegralType | FloatType)
    if isinstance(stored, IntegralType):
        return (
            isinstance(incoming, IntegralType)
            and _INTEGER_PRECISION[incoming] <= _INTEGER_PRECISION[stored]
        )
    if isinstance(incoming, IntegralType):
        incoming = DecimalType(_INTEGER_PRECISION[incoming], 0)
    if isinstance(stored, DecimalType) and isinstance(incoming, DecimalType):
        integer_digits_fit = (
            incoming.precision - incoming.scale <= stored.precision - stored.scale
        )
        return integer_digits_fit and incoming.scale <= stored.scale
    return False


def _conform_fields(get_column, source: StructType, target: StructType) -> list[Column]:
    source_fields = _fields_by_name(source)
    conformed_columns = []
    for name, field in _fields_by_name(target).items():
        if name in source_fields:
            value = _conform_value(
                get_column(source_fields[name].name),
                source_fields[name].dataType,
                field.dataType,
            )
        else:
            value = F.lit(None).cast(field.dataType)
        conformed_columns.append(value.alias(field.name))
    return conformed_columns


def _conform_value(value: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_conform_fields(value.getField, source, target)),
        )
    if isinstance(source, ArrayType):
        return F.transform(
            value,
            lambda item: _conform_value(item, source.elementType, target.elementType),
        )
    return value.cast(target)


def _fields_by_name(struct: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in struct}
