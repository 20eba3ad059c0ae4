"""Trip layouts of the three services, as data.

Each ``ServiceSpec`` lists the raw columns in file order with their
declared types, the pickup and drop-off column names, the renames applied
by cleaning and which columns hold whole numbers. Operators take a spec
instead of hard-coding one layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, TS, I, D, L = (T.StringType(), T.TimestampNTZType(), T.IntegerType(),
                  T.DoubleType(), T.LongType())


@dataclass(frozen=True)
class ServiceSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    pickup: str
    dropoff: str
    renames: dict[str, str] = field(default_factory=dict)
    whole_numbers: tuple[str, ...] = ()   # raw names cleaned to long
    fingerprint: tuple[str, ...] = ()     # fields of the load fingerprint

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def doubles(self) -> set[str]:
        return {c for c, t in self.columns if isinstance(t, T.DoubleType)}

    def clean_name(self, raw: str) -> str:
        return self.renames.get(raw, raw)


_TAXI_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

YELLOW = ServiceSpec(
    name="yellow",
    columns=(
        ("VendorID", S), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
        ("passenger_count", I), ("trip_distance", D), ("RatecodeID", S),
        ("store_and_fwd_flag", S), ("PULocationID", S), ("DOLocationID", S),
        ("payment_type", I), ("fare_amount", D), ("extra", D), ("mta_tax", D),
        ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
        ("total_amount", D), ("congestion_surcharge", D),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    renames=_TAXI_RENAMES,
    whole_numbers=("VendorID", "passenger_count", "RatecodeID", "PULocationID",
                   "DOLocationID", "payment_type"),
    fingerprint=("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                 "PULocationID", "DOLocationID", "fare_amount", "trip_distance"),
)

GREEN = ServiceSpec(
    name="green",
    columns=(
        ("VendorID", S), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
        ("store_and_fwd_flag", S), ("RatecodeID", S), ("PULocationID", S),
        ("DOLocationID", S), ("passenger_count", I), ("trip_distance", D),
        ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
        ("tolls_amount", D), ("ehail_fee", D), ("improvement_surcharge", D),
        ("total_amount", D), ("payment_type", I), ("trip_type", I),
        ("congestion_surcharge", D),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    renames=_TAXI_RENAMES,
    whole_numbers=("VendorID", "RatecodeID", "PULocationID", "DOLocationID",
                   "passenger_count", "payment_type", "trip_type"),
    fingerprint=("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                 "PULocationID", "DOLocationID", "fare_amount", "trip_distance"),
)

FHV = ServiceSpec(
    name="fhv",
    columns=(
        ("dispatching_base_num", S), ("pickup_datetime", TS), ("dropOff_datetime", TS),
        ("PUlocationID", L), ("DOlocationID", L), ("SR_Flag", D),
        ("Affiliated_base_number", S),
    ),
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    renames={
        "dropOff_datetime": "dropoff_datetime",
        "PUlocationID": "pu_location_id",
        "DOlocationID": "do_location_id",
        "SR_Flag": "sr_flag",
        "Affiliated_base_number": "affiliated_base_number",
    },
    whole_numbers=("PUlocationID", "DOlocationID", "SR_Flag"),
)

SERVICES = {s.name: s for s in (YELLOW, GREEN, FHV)}

# Raw table of each service inside an input folder.
TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}

ZONES_SCHEMA = T.StructType([
    T.StructField("locationid", L), T.StructField("borough", S),
    T.StructField("zone", S), T.StructField("service_zone", S),
])

# The nine money columns of the staging, fact and mart models.
AMOUNTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
           "ehail_fee", "improvement_surcharge", "congestion_surcharge",
           "total_amount")

MONEY = T.DecimalType(38, 9)
