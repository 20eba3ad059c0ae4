"""Load, attrition, revenue and demand reports agree with the reference SQL."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from farebox.ml.demand_forecast import forecast
from farebox.operators.quantiles import exact_quantiles
from farebox.plans import reports as r
from farebox.plans import reports_sql as sql
from farebox.plans import warehouse, warehouse_sql

JOBS = [
    (r.trip_load_report, sql.TRIP_LOAD_REPORT_SQL),
    (r.trip_attrition, sql.TRIP_ATTRITION_SQL),
    (r.zone_revenue_change, sql.ZONE_REVENUE_CHANGE_SQL),
    (r.daily_zone_demand, sql.DAILY_ZONE_DEMAND_SQL),
    (r.zone_travel_times, sql.ZONE_TRAVEL_TIMES_SQL),
    (warehouse.model_materializations, warehouse_sql.MODEL_MATERIALIZATIONS_SQL),
]


@pytest.mark.parametrize("job, query", JOBS)
def test_reports_match_sql(spark, small, job, query):
    assert assert_same(job(spark, small), small, query) > 0


@pytest.mark.parametrize("job, query", JOBS)
def test_reports_match_sql_on_odd_rows(spark, odd, job, query):
    assert assert_same(job(spark, odd), odd, query) > 0


def test_quantiles_of_a_hot_group_are_exact(spark):
    pick, rows = random.Random(4), []
    for i in range(3000):
        rows.append(("hot" if i % 3 == 0 else f"g{i % 200}", pick.choice([-5, 3, 70, pick.randrange(10**6)])))
    rows += [("one", 7), ("none", None), (None, 1)]
    table = spark.createDataFrame(rows, "name string, v long")
    found = {q.name: (q.n, q.low, q.p90) for q in exact_quantiles(table, ["name"], "v", {"low": 7, "p90": 90}, range_bits=10).collect()}
    groups = {k: [v for name, v in rows if name == k and v is not None] for k, _ in rows if k}
    groups = {k: v for k, v in groups.items() if v}
    assert found.keys() == groups.keys()
    for name, values in groups.items():
        assert found[name] == pytest.approx((len(values), np.quantile(values, 0.07), np.quantile(values, 0.9)))


def test_forecasts_know_no_later_day(spark, tmp_path):
    # Made-up demand with a weekly pattern.
    pick, days = random.Random(8), [dt.date(2020, 10, 1) + dt.timedelta(i) for i in range(80)]
    rows = [(zone, day, pick.randrange(5) + zone * (3 if day.weekday() < 5 else 1)) for zone in range(12) for day in days]
    changed = dt.date(2020, 12, 10)
    found = []
    for more in (0, 50):
        table = spark.createDataFrame([(z, d, n + (more if d == changed else 0)) for z, d, n in rows],
                                      "location_id long, pickup_date date, trips long")
        out = forecast(table, "2020-12-01", str(tmp_path / str(more)))
        found.append({(q.location_id, q.pickup_date): q.predicted_trips for q in out.collect()})
    assert found[0].keys() == found[1].keys() and len(found[0]) == 12 * 19 and min(found[0].values()) >= 0
    differing = {d for z, d in found[0] if abs(found[0][z, d] - found[1][z, d]) > 1e-6}
    assert min(differing) == changed + dt.timedelta(1)
    assert (tmp_path / "0" / "metadata").exists()


def test_forecasts_beat_last_week(spark, large):
    out = r.zone_demand_forecast(spark, large)
    before = r.daily_zone_demand(spark, large).select("location_id", "pickup_date", "trips_week_before")
    errors = out.join(before, ["location_id", "pickup_date"]).agg(
        F.count("*"), F.sqrt(F.avg(F.pow(F.col("trips") - F.col("predicted_trips"), 2))),
        F.sqrt(F.avg(F.pow(F.col("trips") - F.col("trips_week_before"), 2)))).first()
    assert errors[0] == out.count() > 0
    assert errors[1] <= 0.85 * errors[2], errors
