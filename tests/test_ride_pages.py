"""Rides from landed pages agree with a plain reading of the same JSON."""

import datetime as dt
import json
import re

import pytest

from farebox.plans.ride_pages import api_ride_pages_load, load_ride_pages
from farebox.sources.tables import read_table


def instant(v):
    if type(v) is int:
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    try:
        return dt.datetime.strptime(f"{v['date']} {v['time']}", "%Y-%m-%d %H:%M:%S")
    except (TypeError, KeyError, ValueError):
        return None


def expected(pages):
    for page, body in pages:
        try:
            rides = json.loads(body or "")
        except ValueError:
            continue
        if not isinstance(rides, list) or not all(isinstance(r, dict) for r in rides):
            continue
        for i, ride in enumerate(rides):
            r = {k.lower(): v for k, v in ride.items()}
            count = str(r.get("passenger_count"))
            ends = r.get("coordinates") or {}
            yield (page, i, r.get("vendor_name"), instant(r.get("trip_pickup")), instant(r.get("trip_dropoff")),
                   *[(ends.get(e) or {}).get(p) for e in ("start", "end") for p in ("lat", "lon")],
                   int(float(count)) if re.fullmatch(r"-?\d+(\.0*)?", count) else None,
                   r.get("trip_distance"), r.get("payment_type"),
                   *[r.get(k) for k in ("fare_amt", "tip_amt", "tolls_amt", "total_amt")])


def found(spark, rides):
    return sorted((tuple(r) for r in rides.selectExpr(
        *[f"CAST({c} AS timestamp_ntz) {c}" if "date_time" in c else c for c in rides.columns]).collect()), key=str)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_tables_give_the_same_rides(spark, request, folder):
    root = request.getfixturevalue(folder)
    pages = [tuple(r) for r in read_table(spark, root, "api_ride_pages").select("page", "body").collect()]
    want = sorted(expected(pages), key=str)
    assert want and found(spark, api_ride_pages_load(spark, root)) == want


def test_incomplete_pages_are_set_aside(spark, tmp_path):
    # Made-up and deliberately corrupted pages.
    ride = '{"Vendor_Name": " a ", "Trip_Pickup": {"date": "2009-02-30", "time": "10:00:00"}, "Passenger_Count": "2", ' \
           '"Trip_Dropoff": {"date": "2009-02-03"}, "passengers": [{"name": "n", "rating": 4.5}]}'
    bodies = [f"[{ride}]", f" [{ride}, {ride}] ", "[]", f"[{ride}] x", f"[{ride}][{ride}]", f"[{ride}]] x", f"[{ride}]}} x",
              f'[{ride}], "q": 1', f"[{ride}], 1", f"[{ride}", f"[{ride}, 1]", f"[{ride}, null]", ride, "", None]
    pages = list(enumerate(bodies))
    out = load_ride_pages(spark.createDataFrame(pages, "page long, body string"), str(tmp_path))
    assert found(spark, out) == sorted(expected(pages), key=str) and out.count() == 3
    assert spark.read.parquet(f"{tmp_path}/unreadable_pages").count() == len(bodies) - 3
    assert spark.read.parquet(f"{tmp_path}/rides__passengers").count() == 3
