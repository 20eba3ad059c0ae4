"""Ad-hoc trip questions agree with the reference SQL."""

import pytest

from compare import assert_same
from farebox.plans import adhoc as a
from farebox.plans import adhoc_sql as sql

CASES = [
    (a.zone_labeled_trips, sql.ZONE_LABELED_TRIPS_SQL),
    (a.distance_band_counts, sql.DISTANCE_BAND_COUNTS_SQL),
    (a.trips_per_period, sql.TRIPS_PER_PERIOD_SQL),
    (a.distinct_pickup_zones, sql.DISTINCT_PICKUP_ZONES_SQL),
    (a.vendors_in_date_range, sql.VENDORS_IN_DATE_RANGE_SQL),
    (a.global_min_max, sql.GLOBAL_MIN_MAX_SQL),
    (a.busiest_days, sql.BUSIEST_DAYS_SQL),
    (a.daily_zone_stats, sql.DAILY_ZONE_STATS_SQL),
    (a.longest_trip_per_day, sql.LONGEST_TRIP_PER_DAY_SQL),
    (a.zones_over_revenue, sql.ZONES_OVER_REVENUE_SQL),
    (a.max_tip_by_dropoff, sql.MAX_TIP_BY_DROPOFF_SQL),
    (a.orphan_location_trips, sql.ORPHAN_LOCATION_TRIPS_SQL),
    (a.zero_fare_count, sql.ZERO_FARE_COUNT_SQL),
    (a.vendor_trips_in_range, sql.VENDOR_TRIPS_IN_RANGE_SQL),
    (a.monthly_files, sql.MONTHLY_FILES_SQL),
    (a.missing_vendor_trips, sql.MISSING_VENDOR_TRIPS_SQL),
    (a.source_freshness, sql.SOURCE_FRESHNESS_SQL),
    (a.file_duplicate_report, sql.FILE_DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_adhoc_matches_sql(spark, medium, job, query):
    assert_same(job(spark, medium), medium, query)


def test_approx_distinct_within_bound(spark, medium):
    exact = a.distinct_pickup_zones(spark, medium).first()[0]
    approx = a.approx_distinct_pickup_zones(spark, medium).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_preview_rows_are_input_rows(spark, small):
    rows = a.preview_rows(spark, small).collect()
    assert len(rows) == 100
    from farebox.sources.tables import read_trips
    src = read_trips(spark, small, "yellow")
    prev = spark.createDataFrame(rows, src.schema)
    assert prev.exceptAll(src).count() == 0


def test_table_profile_counts(spark, small):
    prof = a.table_profile(spark, small).collect()
    assert [r.column_name for r in prof][:2] == ["VendorID", "tpep_pickup_datetime"]
    assert all(r.non_null_count + r.null_count == r.row_count for r in prof)
    assert prof[0].data_type == "string" and prof[1].data_type == "timestamp_ntz"


def test_mixed_type_columns_flags_vendor(spark, small):
    rows = {r.column_name: r for r in a.mixed_type_columns(spark, small).collect()}
    assert set(rows) == {"VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID",
                         "DOLocationID"}
    assert rows["VendorID"].mixed and rows["VendorID"].decimal_values > 0


def test_join_keys_in_where_or_on_give_same_rows(spark, small):
    from farebox.plans import adhoc
    on = adhoc.zone_labeled_trips(spark, small)
    where = adhoc.zone_labeled_trips_sql(spark, small)
    assert on.exceptAll(where).count() == 0 and where.exceptAll(on).count() == 0
    plan = where._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_trip_speed_outliers_match_sql(spark, medium):
    from farebox.plans import adhoc
    assert_same(adhoc.trip_speed_outliers(spark, medium), medium, sql.TRIP_SPEED_OUTLIERS_SQL)
