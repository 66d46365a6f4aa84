"""Declared schemas for the lab's tables. Every read is validated against them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MEASUREMENT_FIELDS = {
    "date_time": _BIGINT,
    "data_type": _INT,
    "data_value": _DOUBLE,
    "src_seq": _BIGINT,
}

SCHEMAS = {
    "tests": build_schema(
        test_id=_BIGINT, test_name=_TEXT, first_start_datetime=_BIGINT
    ),
    "excluded_tests": build_schema(test_name=_TEXT),
    "test_channels": build_schema(test_id=_BIGINT, channel_id=_BIGINT),
    "run_windows": build_schema(
        test_id=_BIGINT,
        channel_id=_BIGINT,
        first_start_datetime=_BIGINT,
        last_end_datetime=_BIGINT,
        databases=_TEXT,
        schedule_name=_TEXT,
        cell_barcode=_TEXT,
        nominal_capacity=_DOUBLE,
        remarks=_TEXT,
    ),
    "step_events": build_schema(
        db=_TEXT,
        test_id=_BIGINT,
        channel_id=_BIGINT,
        date_time=_BIGINT,
        new_step_id=_BIGINT,
        new_cycle_id=_BIGINT,
    ),
    "readings": build_schema(db=_TEXT, channel_id=_BIGINT, **_MEASUREMENT_FIELDS),
    "aux_readings": build_schema(db=_TEXT, auxch_id=_BIGINT, **_MEASUREMENT_FIELDS),
    "ledger": build_schema(
        converted_test_ch=_TEXT, lasttime=_BIGINT, record_length=_BIGINT
    ),
}

# Tables present in every result database.
MEASUREMENT_TABLES = ("step_events", "readings", "aux_readings")


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, table_name: str
) -> None:
    """Raise a `SchemaError` listing all missing columns and type mismatches, if there are any."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame,
    expected_schema: StructType,
    table_name: str,
    keep_extra: bool = False,
) -> DataFrame:
    """Validate the schema and drop undeclared columns unless `keep_extra` is set."""
    validate_schema(df.schema, expected_schema, table_name)
    if keep_extra or df.columns == expected_schema.names:
        return df
    return df.select(*expected_schema.names)


def require_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Add not-null checks, evaluated at read time, to every declared column except `data_value`."""
    key_columns = [name for name in SCHEMAS[table_name].names if name != "data_value"]
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{table_name}: {name} is missing"))
            for name in key_columns
        }
    )
