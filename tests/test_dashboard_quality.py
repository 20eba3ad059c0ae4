"""Dashboard datasets and model data tests agree with the reference SQL."""

import pytest

from compare import assert_same
from farebox.plans import dashboard as d
from farebox.plans import dashboard_sql as dsql
from farebox.plans import quality as q
from farebox.plans import quality_sql as qsql

CASES = [
    (d.trips_per_day_by_service, dsql.TRIPS_PER_DAY_BY_SERVICE_SQL),
    (d.trip_scorecard, dsql.TRIP_SCORECARD_SQL),
    (d.service_share, dsql.SERVICE_SHARE_SQL),
    (d.trips_per_pickup_zone, dsql.TRIPS_PER_PICKUP_ZONE_SQL),
    (d.trips_per_month_by_year, dsql.TRIPS_PER_MONTH_BY_YEAR_SQL),
    (q.duplicate_trip_ids, qsql.DUPLICATE_TRIP_IDS_SQL),
    (q.invalid_payment_types, qsql.INVALID_PAYMENT_TYPES_SQL),
    (q.orphan_zone_references, qsql.ORPHAN_ZONE_REFERENCES_SQL),
]


@pytest.mark.parametrize("job, query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, query):
    assert_same(job(spark, small), small, query)


def test_warehouse_build_gates_on_errors(spark, small, tmp_path):
    rows = q.warehouse_build(spark, small, base=str(tmp_path)).collect()
    assert len(rows) == 15
    staging_errors = [r for r in rows if r.model.startswith("stg") and r.status == "error"]
    fact_rows = [r for r in rows if r.model == "fact_trips"]
    if staging_errors:
        assert all(r.status == "skipped" and r.failures is None for r in fact_rows)
        assert not (tmp_path / "dev_dev" / "fact_trips").exists()
    else:
        assert all(r.failures is not None for r in fact_rows)
        assert (tmp_path / "dev_dev" / "dm_monthly_zone_revenue").exists()
    for r in rows:
        if r.failures is not None:
            assert (r.status == "pass") == (r.failures == 0)


def test_warehouse_build_without_orphans_builds_everything(spark, small, tmp_path):
    # Zones made up to cover every staged id, so no relationship test errors.
    from pyspark.sql import functions as F
    zones = spark.range(0, 100000).select(F.col("id").alias("locationid"),
                                          F.lit("Manhattan").alias("borough"),
                                          F.concat(F.lit("z"), F.col("id")).alias("zone"),
                                          F.lit("Boro Zone").alias("service_zone"))
    root = tmp_path / "tables"
    for name in ("green_trips", "yellow_trips"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    zones.write.parquet(str(root / "taxi_zones.parquet"))
    rows = q.warehouse_build(spark, str(root), environment="prod", base=str(tmp_path / "wh")).collect()
    assert not [r for r in rows if r.status in ("error", "skipped")]
    assert (tmp_path / "wh" / "prod" / "dm_monthly_zone_revenue").exists()
