"""Input table schemas and constants for commonly used column names."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONTH = "source_month"
OPERATOR = "hvfhs_license_num"
PICKUP_TIME = "pickup_datetime"
DROPOFF_TIME = "dropoff_datetime"
PICKUP_ID = "pulocationid"
DROPOFF_ID = "dolocationid"
FARE = "base_passenger_fare"
ROUTE = (PICKUP_ID, DROPOFF_ID)

# Trips have no primary key. Row-level results include these columns to trace a trip to its source.
CORE_TRIP_COLUMNS = (PICKUP_TIME, PICKUP_ID, DROPOFF_ID, FARE)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the nullable ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# IDs are declared as 64-bit because some monthly files store them in 32 bits and others in 64.
TRIP_FILE_SCHEMA = schema_of(
    hvfhs_license_num=STRING,
    dispatching_base_num=STRING,
    originating_base_num=STRING,
    request_datetime=TIMESTAMP_NTZ,
    on_scene_datetime=TIMESTAMP_NTZ,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pulocationid=LONG,
    dolocationid=LONG,
    trip_miles=DOUBLE,
    trip_time=LONG,
    base_passenger_fare=DOUBLE,
    tolls=DOUBLE,
    sales_tax=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    tips=DOUBLE,
    driver_pay=DOUBLE,
    shared_request_flag=STRING,
    shared_match_flag=STRING,
    wav_request_flag=STRING,
    wav_match_flag=STRING,
)
TRIP_COLUMNS = tuple(TRIP_FILE_SCHEMA.names)

TRIPS_SCHEMA = schema_of(schema_of(source_month=STRING), TRIP_FILE_SCHEMA)
TRIP_UPDATES_SCHEMA = schema_of(
    schema_of(source_month=STRING, edition=INT), TRIP_FILE_SCHEMA
)

# Zone lookup schemas: the raw CSV file and the normalised table.
LOOKUP_FILE_SCHEMA = schema_of(
    LocationID=LONG, Borough=STRING, Zone=STRING, zone_note=STRING
)
ZONES_SCHEMA = schema_of(
    line_no=LONG, locationid=LONG, borough=STRING, zone_name=STRING, zone_note=STRING
)
ZONE_CHANGES_SCHEMA = schema_of(
    change_id=LONG,
    effective_at=TIMESTAMP_NTZ,
    locationid=LONG,
    borough=STRING,
    zone_name=STRING,
    retired=BOOLEAN,
)

LOOKUP_DOWNLOADS_SCHEMA = schema_of(
    download_id=LONG, fetched_at=TIMESTAMP_NTZ, http_status=INT, body=STRING
)
PUBLISHED_FILES_SCHEMA = schema_of(
    file_name=STRING, size_bytes=LONG, published_at=TIMESTAMP_NTZ
)
PUBLISHED_COUNTS_SCHEMA = schema_of(
    batch_id=LONG, source_month=STRING, edition=INT, row_count=LONG
)
LANDED_FILES_SCHEMA = schema_of(
    file_name=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ
)
