"""Queries without reference SQL, checked against plain-Python computations."""

import re
import statistics

from farebox.plans import adhoc
from farebox.plans import tip_model as T
from farebox.sources.tables import read_trips


def test_feature_info_brute_force(spark, small):
    info = {r.input: r for r in T.tip_feature_info(spark, small).collect()}
    rows = T.features_plan(spark, small).collect()
    for c in ("passenger_count", "trip_distance", "fare_amount", "tolls_amount"):
        vals = sorted(float(r[c]) for r in rows if r[c] is not None)
        r = info[c]
        assert abs(r.min - vals[0]) < 1e-9 and abs(r.max - vals[-1]) < 1e-9
        assert abs(r.mean - statistics.fmean(vals)) < 1e-6 * max(1, abs(r.mean))
        assert abs(r.stddev - statistics.stdev(vals)) < 1e-6 * max(1, r.stddev)
        lo, hi = sum(v < r.median for v in vals), sum(v <= r.median for v in vals)
        slack = 0.01 * len(vals) + 1
        assert lo - slack <= len(vals) / 2 <= hi + slack
        assert r.null_count == sum(r2[c] is None for r2 in rows) and r.category_count is None
    for c in ("pu_location_id", "do_location_id", "payment_type"):
        assert info[c].category_count == len({r[c] for r in rows if r[c] is not None})
        assert info[c].min is None and info[c].dimension == 1


def test_one_hot_marks_own_category(spark, small):
    out = T.ml_one_hot(spark, small).collect()
    for c in ("pu_location_id", "do_location_id", "payment_type"):
        labels = sorted({r[c] for r in out})
        for r in out[:500]:
            v = r[f"{c}_onehot"]
            assert v.numNonzeros() == 1 and v.toArray()[labels.index(r[c])] == 1.0


def test_multi_hot_matches_arrays(spark, small):
    out = T.ml_multi_hot(spark, small).collect()
    vocab = set()
    for r in out:
        vocab |= set(r.charges)
    for r in out[:500]:
        assert r.charges_multi_hot.numNonzeros() == len(set(r.charges))
        assert all(x == 1.0 for x in r.charges_multi_hot.values)


def test_table_profile_brute_force(spark, small):
    prof = adhoc.table_profile(spark, small).collect()
    rows = read_trips(spark, small, "yellow").collect()
    for p in prof:
        assert p.row_count == len(rows)
        assert p.null_count == sum(r[p.column_name] is None for r in rows)


def test_mixed_type_columns_brute_force(spark, small):
    got = {r.column_name: r for r in adhoc.mixed_type_columns(spark, small).collect()}
    rows = read_trips(spark, small, "yellow").collect()
    for c, r in got.items():
        kinds = {"i": 0, "d": 0, "t": 0, "n": 0}
        for row in rows:
            v = row[c]
            if v is None:
                kinds["n"] += 1
                continue
            v = v.strip(" ")
            if re.fullmatch(r"[+-]?[0-9]+", v):
                kinds["i"] += 1
            elif re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", v):
                kinds["d"] += 1
            else:
                kinds["t"] += 1
        assert (r.integer_values, r.decimal_values, r.text_values, r.null_values) == \
            (kinds["i"], kinds["d"], kinds["t"], kinds["n"])
        assert r.mixed == (sum(kinds[k] > 0 for k in "idt") > 1)
