"""Column names and schemas for the input tables.

Schemas are declared explicitly because inference requires an extra scan, treats empty columns
as strings, and parses codes such as ``007`` or ``0E8`` as numbers.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fields of a flight report, in file order. CRS marks a scheduled value.
FLIGHT_COLUMNS = (
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "DepTime",
    "CRSDepTime",
    "ArrTime",
    "CRSArrTime",
    "UniqueCarrier",
    "FlightNum",
    "TailNum",
    "ActualElapsedTime",
    "CRSElapsedTime",
    "AirTime",
    "ArrDelay",
    "DepDelay",
    "Origin",
    "Dest",
    "Distance",
    "TaxiIn",
    "TaxiOut",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)
STRING_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")
INTEGER_COLUMNS = tuple(name for name in FLIGHT_COLUMNS if name not in STRING_COLUMNS)
HHMM_COLUMNS = ("DepTime", "CRSDepTime", "ArrTime", "CRSArrTime")

MONTH_COLUMNS = ("Year", "Month")
DATE_COLUMNS = (*MONTH_COLUMNS, "DayofMonth")
ROUTE_COLUMNS = ("Origin", "Dest")

# Natural key of a flight. It is not enforced, so duplicates and nulls are possible.
FLIGHT_KEY = (*DATE_COLUMNS, "UniqueCarrier", "FlightNum", "Origin")
FLIGHT_VALUE_COLUMNS = tuple(name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY)

# Maps each arrival delay cause to the column holding the minutes attributed to it.
DELAY_CAUSE_COLUMNS = {
    "carrier": "CarrierDelay",
    "weather": "WeatherDelay",
    "nas": "NASDelay",
    "security": "SecurityDelay",
    "late_aircraft": "LateAircraftDelay",
}

# Maps each cancellation reason to its CancellationCode.
CANCELLATION_CODES = {"carrier": "A", "weather": "B", "system": "C", "security": "D"}
SECURITY_CODE = CANCELLATION_CODES["security"]

FLIGHTS_SCHEMA = StructType(
    [
        StructField(name, StringType() if name in STRING_COLUMNS else IntegerType())
        for name in FLIGHT_COLUMNS
    ]
)

CARRIERS_SCHEMA = StructType(
    [StructField("Code", StringType()), StructField("Description", StringType())]
)

AIRPORTS_SCHEMA = StructType(
    [
        StructField("iata", StringType()),
        StructField("airport", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("country", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

REVISIONS_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("change_type", StringType()),
        *FLIGHTS_SCHEMA.fields,
        StructField("remark", StringType()),
    ]
)

# Archived text stored as numbered lines, for a single file and for multiple named files.
LINES_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("line", StringType())]
)
FILE_LINES_SCHEMA = StructType(
    [StructField("file_name", StringType()), *LINES_SCHEMA.fields]
)
