"""Input table schemas and the column groups of the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


METRIC_COLUMNS = (
    "score",
    "distance_km",
    "avg_speed",
    "fuel_total",
    "onboard_avg",
    "odometer",
)
HISTORY_KEY = ("plate", "record_date")
MONTH_COLUMNS = ("year", "month")
# Upserting an existing key overwrites UPDATED_COLUMNS and leaves INSERT_ONLY_COLUMNS unchanged.
UPDATED_COLUMNS = ("source", "brand", "model", *METRIC_COLUMNS)
INSERT_ONLY_COLUMNS = ("year", "month", "fleet", "traction", "vehicle_group")
# Pending rows are applied in this order.
LOAD_ORDER = ("load_date", "write_seq")
REQUEST_KEY = ("run_date", "plate")
ATTEMPT_KEY = ("run_date", "plate", "attempt")

HISTORY = struct(
    source=STRING,
    year=INT,
    month=INT,
    record_date=DATE,
    fleet=STRING,
    plate=STRING,
    brand=STRING,
    model=STRING,
    traction=STRING,
    vehicle_group=STRING,
    **dict.fromkeys(METRIC_COLUMNS, DOUBLE),
)
RESPONSES_SCHEMA = struct(
    plate=STRING,
    run_date=DATE,
    attempt=INT,
    fetched_at=LOCAL_TIME,
    elapsed_ms=INT,
    http_status=INT,
    body=STRING,
    error=STRING,
)
READINGS_SCHEMA = struct(
    reading_id=LONG,
    plate=STRING,
    reading_ts=LOCAL_TIME,
    received_at=LOCAL_TIME,
    odometer_m=LONG,
    fuel_ml=LONG,
    speed_kmh=DOUBLE,
)
REGISTRY_SCHEMAS = {
    "vehicle": struct(plate=STRING, brand_id=LONG, model_id=LONG, body_type_id=LONG),
    "vehicle_modality": struct(plate=STRING, modality=STRING),
    "vehicle_brand": struct(brand_id=LONG, brand=STRING),
    "vehicle_model": struct(model_id=LONG, model=STRING),
    "body_type": struct(body_type_id=LONG, group_id=LONG),
    "vehicle_group": struct(group_id=LONG, description=STRING),
    "vehicle_status": struct(status_id=LONG, status=STRING),
    "status_history": struct(
        seq=LONG, plate=STRING, status_id=LONG, status_ts=LOCAL_TIME
    ),
}
TABLE_SCHEMAS = {
    **REGISTRY_SCHEMAS,
    "api_responses": RESPONSES_SCHEMA,
    "telemetry_history": HISTORY,
    "pending_facts": struct(struct(write_seq=LONG, load_date=DATE), HISTORY),
    "tracker_readings": READINGS_SCHEMA,
}
# Tables that use plate as a foreign key to the vehicle registry.
PLATE_TABLES = tuple(
    name
    for name, schema in TABLE_SCHEMAS.items()
    if name != "vehicle" and "plate" in schema.names
)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` unless ``df`` has every column of ``schema`` with its declared type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))
