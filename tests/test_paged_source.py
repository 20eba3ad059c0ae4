"""The paged API data source, on made-up page files."""

import json

from farebox.sources import paged_api


def _pages(tmp_path, counts):
    # Made-up ride records, a few per page; pages after the counts are absent.
    n = 0
    for page, k in enumerate(counts, start=1):
        recs = []
        for _ in range(k):
            n += 1
            recs.append({"Fare_Amt": float(n), "vendor_name": "VTX", "Rate_Code": None,
                         "Trip_Dropoff_DateTime": f"2009-06-{1 + n % 28:02d} 10:00:00"})
        (tmp_path / f"page_{page}.json").write_text(json.dumps(recs))
    return str(tmp_path / "page_{page}.json")


def test_last_page_by_doubling_and_bisection(tmp_path):
    url = _pages(tmp_path, [3] * 37)
    assert paged_api.last_nonempty_page(url, 1) == 37
    assert paged_api.last_nonempty_page(url, 40) == 39


def test_reads_until_first_empty_page(spark, tmp_path):
    url = _pages(tmp_path, [2, 3, 1, 0, 5])
    pages = paged_api.read_pages(spark, url, pages_per_partition=2)
    rows = pages.collect()
    assert sorted({r.page for r in rows}) == [1, 2, 3] and len(rows) == 6
    assert pages.rdd.getNumPartitions() == 2


def test_records_parsed_with_inference(spark, tmp_path):
    url = _pages(tmp_path, [2, 2, 2])
    records = paged_api.load_records(paged_api.read_pages(spark, url),
                                     str(tmp_path / "landing"))
    assert "Rate_Code" not in records.columns
    assert dict(records.dtypes)["Fare_Amt"] == "double" and records.count() == 6
