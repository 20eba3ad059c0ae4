"""Ride API loads and nested ride records."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from farebox.operators import incremental as inc
from farebox.plans import api as A
from farebox.plans import api_sql as asql
from farebox.plans import rides as R
from farebox.plans import rides_sql as rsql


@pytest.mark.parametrize("job, query", [
    (A.api_rides_full_load, asql.API_RIDES_FULL_LOAD_SQL),
    (A.api_rides_append_twice, asql.API_RIDES_APPEND_TWICE_SQL),
    (A.api_rides_incremental_load, asql.API_RIDES_INCREMENTAL_LOAD_SQL),
    (A.avg_api_trip_minutes, asql.AVG_API_TRIP_MINUTES_SQL),
])
def test_api_loads_match_sql(spark, small, job, query):
    assert_same(job(spark, small), small, query)


def test_pages_stop_at_first_empty_page(spark):
    rows = [(p, p * 10) for p in (1, 1, 2, 3, 5, 6)]
    df = spark.createDataFrame(rows, "page long, v long")
    assert sorted(r.page for r in inc.pages_until_empty(df).collect()) == [1, 1, 2, 3]
    assert inc.pages_until_empty(df.filter("page > 1")).count() == 0


def test_cursor_replay_matches_page_by_page_runs(spark, tmp_path):
    # Made-up records: pages arrive in order, one late record on page 3,
    # a repeated record at the cursor on page 2.
    rows = [(1, "a", 10), (1, "b", 12), (2, "b", 12), (2, "c", 15), (3, "late", 11),
            (3, "d", 15), (3, "d2", 20), (4, "e", 20), (4, "e", 20)]
    df = spark.createDataFrame(rows, "page long, name string, t long")
    one_job = inc.cursor_append(df, "t", inc.CursorState(5, None), "page").drop(inc.HASH)
    state, runs = inc.CursorState(5, None), []
    for p in (1, 2, 3, 4):
        page = df.filter(F.col("page") == p).drop("page")
        app = inc.cursor_append(page, "t", state).cache()
        runs += [(r.name, r.t) for r in app.collect()]
        state = inc.advance(state, app, "t")
    got = sorted((r.name, r.t) for r in one_job.collect())
    assert got == sorted(runs)
    assert ("late", 11) not in got and got.count(("b", 12)) == 1 and got.count(("e", 20)) == 1


def test_flatten_parent_and_child(spark, small, tmp_path):
    parent, child = R.flatten_rides(R.read_table(spark, small, "ride_records"), str(tmp_path))
    assert_same(parent.drop("row_id"), small, rsql.NESTED_RIDES_FLATTEN_SQL)
    assert parent.select("row_id").distinct().count() == parent.count()
    linked = child.join(parent, child.parent_row_id == parent.row_id).select(
        "record_hash", "extracted_at", "position", "name", "rating")
    assert_same(linked, small, rsql.NESTED_RIDES_PASSENGERS_SQL)


def test_upsert_keeps_latest_and_is_order_free(spark, small, tmp_path):
    rows = R.read_table(spark, small, "ride_records")
    out = R.upsert_rides(rows, str(tmp_path / "all"))
    assert_same(out, small, rsql.RIDE_RECORDS_UPSERT_SQL)
    late = rows.filter(F.col("extracted_at") >= F.lit("2009-06-10").cast("timestamp_ntz"))
    early = rows.subtract(late)
    path = str(tmp_path / "batches")
    R.upsert_rides(late, path)
    R.upsert_rides(early, path)
    again = R.upsert_rides(late, path)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_history_versions_brute_force(spark, small, tmp_path):
    rows = R.read_table(spark, small, "ride_records")
    path = str(tmp_path / "h")
    hist = R.history_rides(rows, path)
    got = sorted((r.record_hash, r.valid_from, r.valid_to, r.is_current) for r in hist.collect())
    by_key = {}
    for r in rows.collect():
        by_key.setdefault(r.record_hash, []).append(r)
    expected = []
    for key, rs in by_key.items():
        rs.sort(key=lambda r: r.extracted_at)
        kept = []
        for r in rs:
            vals = (r.vendor_name, r.time, r.coordinates, r.passengers)
            if not kept or kept[-1][1] != vals:
                kept.append((r.extracted_at, vals))
        for i, (at, _) in enumerate(kept):
            nxt = kept[i + 1][0] if i + 1 < len(kept) else None
            expected.append((key, at, nxt, nxt is None))
    assert got == sorted(expected)
    assert R.history_rides(rows, path).count() == len(got)


def test_schema_evolution_widens_table(spark, small):
    out = A.rides_schema_evolution(spark, small)
    assert out.columns[:15] == A.api_rides_full_load(spark, small).columns
    assert out.filter(F.col("record_hash").isNotNull() & F.col("fare_amt").isNotNull()).count() == 0


def test_versions_hot_key_across_chunks(spark):
    import datetime as dt
    from farebox.operators.versions import versions
    # Made-up deliveries: one key with many versions over several days,
    # repeats inside and across day boundaries.
    base = dt.datetime(2009, 6, 1, 23, 0)
    vals = ["a", "a", "b", "b", "b", "a", "c", "c", "a", "a"]
    rows = [("hot", base + dt.timedelta(hours=7 * i), v) for i, v in enumerate(vals)]
    rows += [("cold", base, "x"), ("cold", base, "x")]
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, v string")
    got = sorted((r.k, r.valid_from, r.valid_to, r.v) for r in versions(df, "k", "at").collect())
    starts = [i for i, v in enumerate(vals) if i == 0 or vals[i - 1] != v]
    expected = []
    for j, i in enumerate(starts):
        nxt = base + dt.timedelta(hours=7 * starts[j + 1]) if j + 1 < len(starts) else None
        expected.append(("hot", base + dt.timedelta(hours=7 * i), nxt, vals[i]))
    expected.append(("cold", base, None, "x"))
    assert got == sorted(expected, key=lambda t: (t[0], t[1], t[2] or base, t[3]))


def test_running_max_across_page_blocks(spark, monkeypatch):
    monkeypatch.setattr(inc, "PAGE_BLOCK", 3)
    vals = [5, 2, 9, 1, 1, 12, 3, 4, 20, 0]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(vals)], "p long, v long")
    got = {r.p: r._before for r in inc.running_max_before(df, "p", "v", F.lit(4)).collect()}
    for i in range(len(vals)):
        assert got[i + 1] == max([4] + vals[:i])


def test_one_unreadable_time_is_one_null(spark, tmp_path, monkeypatch):
    # Made-up rides; one drop-off is no time, one field never has a value.
    rows = [(1, f"2009-06-{d:02d} 10:00:00", f"2009-06-{d:02d} 11:00:00", None) for d in range(16, 26)]
    rows.append((1, "2009-06-26 10:00:00", "2009-06-27 11:00:00", None))
    schema = "page long, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Rate_Code string"
    root, dest = str(tmp_path), str(tmp_path / "dest")
    spark.createDataFrame([*rows, (1, "soon", "2009-06-27 11:30:00", None)], schema).write.parquet(f"{root}/api_rides.parquet")
    out = A.api_rides_incremental_load(spark, root, dest)
    assert dict(out.dtypes) == {"trip_pickup_date_time": "timestamp", "trip_dropoff_date_time": "timestamp"}
    assert out.count() == 12 and out.filter("trip_pickup_date_time IS NULL").count() == 1
    assert [tuple(r) for r in A.unread_times(spark, dest).collect()] == [("trip_pickup_date_time", "soon")]
    # The kinds are kept: a later delivery of nothing but unreadable times changes no type.
    later = [(1, "?", "2009-06-28 11:00:00", "B")]
    spark.createDataFrame(later, schema).write.mode("overwrite").parquet(f"{root}/api_rides.parquet")
    looked_at, learn = [], inc.value_kinds
    monkeypatch.setattr(inc, "value_kinds", lambda df, columns: looked_at.append(columns) or learn(df, columns))
    assert A.incremental_run(A.extract(spark, root, dest), dest) == 1
    assert looked_at == [["Rate_Code"]]
    assert dict(A.loaded_rides(spark, dest).dtypes) == {**dict(out.dtypes), "rate_code": "string"}
