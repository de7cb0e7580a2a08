"""Helpers for defining and validating DataFrame schemas."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


class SchemaMismatchError(ValueError):
    """Raised when column names or types differ from the declared schema."""


def column(name: str, type_name: str, description: str = "") -> StructField:
    """Build a nullable field, storing `description` as its column comment."""
    metadata = {"comment": description} if description else None
    return StructField(name, _TYPES[type_name], metadata=metadata)


def build_schema(**types: str) -> StructType:
    """Build a schema from `name="type"` pairs."""
    return StructType([column(name, type_name) for name, type_name in types.items()])


def validate_schema(actual: StructType, declared: StructType, table: str) -> None:
    """Raise `SchemaMismatchError` unless both schemas have the same column names and types."""
    found = _schema_signature(actual)
    expected = _schema_signature(declared)
    if found != expected:
        raise SchemaMismatchError(
            f"{table}: missing {sorted(expected - found)}, unexpected {sorted(found - expected)}"
        )


def _schema_signature(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
