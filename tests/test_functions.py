"""Edge cases of the column functions and small operators, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import (location_label, minute_diff, payment_description,
                               row_fingerprint, snake_case, trip_id, utc_instant, whole_number)
from farebox.operators.dedupe import first_per_key
from farebox.operators.joins import flag_unlisted
from farebox.operators.trips import distance_band_counts


def test_whole_number_parsing(spark):
    df = spark.createDataFrame([("1.0",), (" 48 ",), ("x",), ("NaN",), ("2.5",), ("-2.5",),
                                (None,), ("",)], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [1, 48, None, None, 3, -3, None, None]


def test_location_label_never_null(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "b string, z string")
    assert [r[0] for r in df.select(location_label("b", "z")).collect()] == ["a / ", " / "]


def test_minute_diff_counts_boundaries(spark):
    df = spark.createDataFrame([("2009-06-01 00:00:59", "2009-06-01 00:01:01"),
                                ("2009-06-01 00:05:00", "2009-06-01 00:04:59")], "a string, b string")
    got = [r[0] for r in df.select(minute_diff(utc_instant("a"), utc_instant("b"))).collect()]
    assert got == [1, -1]


def test_payment_labels(spark):
    df = spark.createDataFrame([(c,) for c in (0, 1, 2, 3, 4, 5, 6, 7, None)], "p int")
    got = [r[0] for r in df.select(payment_description("p")).collect()]
    assert got == ["EMPTY", "Credit card", "Cash", "No charge", "Dispute", "Unknown",
                   "Voided trip", "EMPTY", "EMPTY"]


def test_fingerprint_separates_fields_and_nulls(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "3"), ("", "3"), ("1", "23")],
                               "a string, b string")
    fps = [r[0] for r in df.select(row_fingerprint(["a", "b"])).collect()]
    assert len(set(fps[:4])) == 4 and fps[0] == fps[4] and len(fps[0]) == 32


def test_fingerprint_keeps_microseconds(spark):
    t = dt.datetime(2019, 1, 1, 0, 0, 0, 123456)
    df = spark.createDataFrame([(t,), (t.replace(microsecond=123457),)], "t timestamp_ntz")
    fps = [r[0] for r in df.select(row_fingerprint(["t"])).collect()]
    assert fps[0] != fps[1]


def test_trip_id_format(spark):
    df = spark.createDataFrame([(2, dt.datetime(2019, 1, 1, 5, 6, 7))], "v long, p timestamp_ntz")
    import hashlib
    assert df.select(trip_id("v", "p")).first()[0] == \
        hashlib.md5(b"2-2019-01-01 05:06:07").hexdigest()


def test_snake_case():
    assert snake_case("Trip_Dropoff_DateTime") == "trip_dropoff_date_time"
    assert snake_case("Fare_Amt") == "fare_amt"
    assert snake_case("vendor_name") == "vendor_name"


def test_first_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (1, 3, "c"), (2, None, "d")],
                               "k int, o int, x string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [(1, 2, "b"), (2, None, "d")]


def test_not_in_three_valued(spark):
    trips = spark.createDataFrame([(1,), (5,), (None,)], "id long")
    zones = spark.createDataFrame([(1,), (2,)], "locationid long")
    flags = [r.id_not_in for r in flag_unlisted(trips, zones, ["id"]).orderBy("id").collect()]
    assert flags == [None, False, True]
    with_null = zones.union(spark.createDataFrame([(None,)], "locationid long"))
    flags = [r.id_not_in for r in flag_unlisted(trips, with_null, ["id"]).orderBy("id").collect()]
    assert flags == [None, False, None]
    empty = zones.limit(0)
    assert all(r.id_not_in for r in flag_unlisted(trips, empty, ["id"]).collect())


def test_distance_bands_bounds_belong_to_lower_band(spark):
    t = dt.datetime(2019, 10, 5)
    rows = [(t, t, d) for d in (1.0, 3.0, 7.0, 10.0, 10.25, None, -1.0)]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, trip_distance double")
    got = tuple(distance_band_counts(df, "p", "d", "2019-10").first())
    assert got == (2, 1, 1, 1, 1)


def test_assemble_timestamp(spark):
    from farebox.functions import assemble_timestamp
    df = spark.createDataFrame([("2009-06-01", "10:20:30", 0)], "d string, t string, u long")
    a, b = df.select(assemble_timestamp("d", "t"), assemble_timestamp(unix_seconds="u")).first()
    assert (a.year, a.month, a.day, a.minute, a.second) == (2009, 6, 1, 20, 30)
    assert b is not None


def test_sql_payment_function(spark):
    from farebox.functions.sql import register_functions
    register_functions(spark)
    got = [r[0] for r in spark.sql(
        "SELECT payment_type_description(c) FROM VALUES (1), (6), (0) AS v(c)").collect()]
    assert got == ["Credit card", "Voided trip", "EMPTY"]


def test_payment_repair_per_service(spark):
    from farebox.operators.cleaning import repaired_payment
    from farebox.schemas import FHV, GREEN, YELLOW
    df = spark.createDataFrame([(0,), (None,), (2,)], "p long")
    y = [r[0] for r in df.select(repaired_payment(F.col("p"), YELLOW)).collect()]
    g = [r[0] for r in df.select(repaired_payment(F.col("p"), GREEN)).collect()]
    f = [r[0] for r in df.select(repaired_payment(F.col("p"), FHV)).collect()]
    assert y == [6, None, 2] and g == [0, 6, 2] and f == [0, None, 2]


def test_unrepresentable_dropoffs_dropped(spark):
    from farebox.operators.cleaning import drop_unrepresentable_dropoffs
    rows = [(dt.datetime(2019, 5, 1),), (dt.datetime(3019, 5, 1),), (None,)]
    df = spark.createDataFrame(rows, "dropoff_datetime timestamp_ntz")
    assert [r[0].year for r in drop_unrepresentable_dropoffs(df).collect()] == [2019]


def test_child_table_lists(spark):
    from farebox.operators.nested import child_table, flatten_structs
    # Made-up records: a list of two, an empty list and a missing list.
    df = spark.createDataFrame(
        [(1, [("a", 4.5), ("b", None)], (1.0, 2.0)), (2, [], None), (3, None, (3.0, 4.0))],
        "id long, passengers array<struct<name:string,rating:double>>, "
        "pos struct<lon:double,lat:double>")
    kids = child_table(df, "id", "passengers").orderBy("position").collect()
    assert [(k.parent_row_id, k.position, k.name) for k in kids] == [(1, 0, "a"), (1, 1, "b")]
    flat = flatten_structs(df)
    assert flat.columns == ["id", "pos__lon", "pos__lat"]
    assert flat.filter("id = 2").first().pos__lon is None


def test_parquet_type_drift(spark, tmp_path):
    from pyspark.sql import types as T
    from farebox.sources.tables import read_parquet_unified
    a, b = str(tmp_path / "m1"), str(tmp_path / "m2")
    spark.createDataFrame([(1, "x")], "pu long, tag string").write.parquet(a)
    spark.createDataFrame([(2.0, "y"), (None, "z")], "pu double, tag string").write.parquet(b)
    schema = T.StructType([T.StructField("pu", T.LongType()), T.StructField("tag", T.StringType())])
    out = {r.tag: r.pu for r in read_parquet_unified(spark, [a, b], schema).collect()}
    assert out == {"x": 1, "y": 2, "z": None}


def test_create_table_if_absent_with_comments(spark, tmp_path):
    from pyspark.sql import types as T
    from farebox.sources.catalog import create_table_if_absent
    schema = T.StructType([T.StructField("unique_row_id", T.StringType()),
                           T.StructField("fare_amount", T.DoubleType())])
    name = "trips_target_for_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert create_table_if_absent(spark, name, schema, str(tmp_path / "t"),
                                  comments={"unique_row_id": "row fingerprint"})
    assert not create_table_if_absent(spark, name, schema, str(tmp_path / "t"))
    described = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE {name}").collect()}
    assert described["unique_row_id"] == "row fingerprint"
    spark.sql(f"DROP TABLE {name}")
