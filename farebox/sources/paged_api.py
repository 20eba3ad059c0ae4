"""A Spark data source for paged JSON APIs: ``spark.read.format("paged_api")``.

A page is fetched from ``url`` with ``{page}`` replaced by its number; it
holds a JSON array of records (or an object with the array under
``records_field``). Pages are numbered from ``first_page`` and the first
empty (or missing) page ends the data.

The driver finds that end with a handful of fetches (doubling, then
bisection), unless ``last_page`` is given; the page range is then split
into input partitions of ``pages_per_partition`` pages, and executors fetch
their pages in parallel, retrying failed requests. Each output row is one
record as JSON text with its page number; ``load_records`` parses them with
Spark's JSON reader, which infers the schema.

``url`` may be ``http(s)://...`` or a file path (or glob) readable by
every executor, for pages landed by an earlier extract.
"""

from __future__ import annotations

import glob
import json
import re
import time
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from farebox.operators.incremental import pages_until_empty
from farebox.tables import write_parquet

SCHEMA = "page bigint, record string"


def fetch_page(url: str, page: int, records_field: str = "", retries: int = 3,
               timeout: float = 30.0) -> list:
    """Records of one page; a missing page is empty."""
    target = url.replace("{page}", str(page))
    for attempt in range(retries + 1):
        try:
            if target.startswith(("http://", "https://")):
                with urllib.request.urlopen(target, timeout=timeout) as response:
                    body = json.loads(response.read().decode("utf-8") or "[]")
            else:
                path = re.sub("^file:(//)?(?=/)", "", target)
                files = sorted(glob.glob(path)) if any(ch in path for ch in "*?[") else [path]
                body = []
                for name in files:
                    try:
                        with open(name, encoding="utf-8") as f:
                            text = f.read().strip()
                    except FileNotFoundError:
                        continue
                    if text:
                        body += json.loads(text)
                if not body:
                    return []
            if records_field and isinstance(body, dict):
                body = body.get(records_field, [])
            return body or []
        except OSError:
            if attempt == retries:
                raise
            time.sleep(2 ** attempt)
    return []


def last_nonempty_page(url: str, first: int, records_field: str = "") -> int:
    """The page before the first empty one (``first - 1`` when none has data).

    Doubles the step until an empty page, then bisects: O(log n) fetches.
    Assumes pages are contiguous, as paging APIs return them.
    """
    if not fetch_page(url, first, records_field):
        return first - 1
    lo, step = first, 1
    while fetch_page(url, lo + step, records_field):
        lo, step = lo + step, step * 2
    hi = lo + step
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if fetch_page(url, mid, records_field):
            lo = mid
        else:
            hi = mid
    return lo


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__(first)
        self.first, self.last = first, last


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.field = options.get("records_field", "")
        self.first = int(options.get("first_page", 1))
        self.per_partition = int(options.get("pages_per_partition", 16))
        self.retries = int(options.get("retries", 3))
        last = options.get("last_page")
        self.last = int(last) if last is not None else last_nonempty_page(
            self.url, self.first, self.field)

    def partitions(self):
        starts = range(self.first, self.last + 1, self.per_partition)
        return [PageRange(s, min(s + self.per_partition - 1, self.last)) for s in starts] \
            or [PageRange(self.first, self.first - 1)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            for record in fetch_page(self.url, page, self.field, self.retries):
                yield page, json.dumps(record, separators=(",", ":"))


class PagedApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))


def read_pages(spark: SparkSession, url: str, **options) -> DataFrame:
    """Rows ``(page, record JSON)`` of every page up to the first empty one."""
    spark.dataSource.register(PagedApiSource)
    return spark.read.format("paged_api").option("url", url).options(**{
        k: str(v) for k, v in options.items()}).load()


def load_records(pages: DataFrame, landing: str) -> DataFrame:
    """Land the pages, then read their records with schema inference.

    Landing first keeps the extract replayable. Records after the first
    empty page are left out, also where the search for the last page missed
    that gap. Fields NULL in every record are not created.
    """
    spark = pages.sparkSession
    pages = pages_until_empty(write_parquet(pages, f"{landing}/pages"))
    pages.select("record").write.mode("overwrite").text(f"{landing}/records")
    return spark.read.option("dropFieldIfAllNull", "true").json(f"{landing}/records")
