"""Paged API records: page selection, normalisation and cursor-based loads.

A paged API returns records page by page until an empty page. Records are
normalised once their schema is known: fields NULL in every record are not
created, names become snake case and time texts become UTC instants.

Incremental loads keep a cursor (the largest value of a column loaded so
far, inclusive bound) and the hashes of the records loaded at exactly that
value, so a rerun over the same pages appends nothing. Both are computed
by Spark; only the cursor itself, one value, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import snake_case
from farebox.operators.nested import AS_IS, ISO_TIME, parse_timestamps, record_hash, unread_times, value_kinds

HASH = "_record_hash"


def pages_until_empty(records: DataFrame, page_col: str = "page", first_page: int = 1) -> DataFrame:
    """Records of pages ``first_page, first_page + 1, ...`` up to the first empty page.

    The first empty page is the smallest page number at or after
    ``first_page`` that holds no record: one small aggregate over the
    distinct page numbers, then a filter.
    """
    pages = records.select(F.col(page_col).cast("bigint").alias("p")).distinct()
    candidates = (pages.select((F.col("p") + 1).alias("p"))
                  .unionByName(records.sparkSession.range(1).select(
                      F.lit(first_page).cast("bigint").alias("p"))))
    empty = (candidates.filter(F.col("p") >= first_page)
             .join(pages, "p", "left_anti").agg(F.min("p")).first()[0])
    return records.filter((F.col(page_col) >= first_page) & (F.col(page_col) < empty))


def learn_fields(records: DataFrame, known: dict[str, str] | None = None,
                 drop: tuple[str, ...] = ("page",)) -> dict[str, str]:
    """How to store each field of API records; fields already ``known`` are not looked at again.

    Fields NULL in every record are left out until one has a value.
    """
    known = known or {}
    return known | value_kinds(records, [c for c in records.columns if c not in drop and c not in known])


def api_normalizer(records: DataFrame, fields: dict[str, str] | None = None) -> Callable[..., DataFrame]:
    """The normaliser of records whose ``fields`` were learned before, or are learned from ``records``.

    Names go to snake case and text columns that hold times become UTC
    timestamps; a text that can't be read as one becomes NULL. The decisions
    are taken once, so every later batch gets the same columns.
    """
    fields = learn_fields(records) if fields is None else fields
    names = {c: snake_case(c) for c in fields}
    if len(set(names.values())) != len(names):
        raise ValueError("column names collide after normalising")
    times = {names[c]: kind == ISO_TIME for c, kind in fields.items() if kind != AS_IS}

    def normalize(batch: DataFrame, keep: tuple[str, ...] = (), unread: str | None = None) -> DataFrame:
        """Normalised records; columns in ``keep`` pass through unchanged.

        ``unread`` names a column for the time texts that could not be read.
        """
        batch = batch.select(*[F.col(f"`{c}`").alias(names[c]) for c in batch.columns if c in names], *keep)
        own = {c: iso for c, iso in times.items() if c in batch.columns}
        return parse_timestamps(batch.withColumn(unread, unread_times(batch, own)) if unread else batch, own)

    return normalize


@dataclass
class CursorState:
    """The stored cursor and the hashes of records loaded at exactly that value."""

    cursor: object
    boundary: DataFrame | None  # one column, HASH


def cursor_append(records: DataFrame, cursor_col: str, state: CursorState,
                  page_col: str | None = None) -> DataFrame:
    """Records an incremental load appends (with their ``HASH`` column).

    Pages (column ``page_col``, default one page) are runs in page order;
    the page number is not part of a record. A run
    appends its records whose ``cursor_col`` is at or after the cursor
    before the run, except records at exactly that cursor that were loaded
    before (same hash, earlier page or the stored boundary); among the
    records at the run's new cursor, identical ones count once. The cursor
    then becomes the largest value loaded so far.

    The cursor before each page is a running maximum over the earlier
    pages' maxima (one row per page); records older than it are dropped.
    """
    cols = [c for c in records.columns if c != page_col]
    d = F.col(cursor_col)
    c0 = F.lit(state.cursor).cast(records.schema[cursor_col].dataType)
    if page_col is None:
        rows = records.withColumn(HASH, record_hash(cols)).filter(d >= c0)
        if state.boundary is not None:
            # The hash covers the cursor value, so only records at the old cursor match.
            rows = rows.join(state.boundary, HASH, "left_anti")
        at_top = d == F.lit(records.agg(F.max(cursor_col)).first()[0])
        return (rows.filter(~at_top).unionByName(rows.filter(at_top).dropDuplicates([HASH]))
                .select(*cols, HASH))
    rows = records.withColumns({HASH: record_hash(cols), "_page": F.col(page_col)})
    page_max = rows.groupBy("_page").agg(F.max(cursor_col).alias("_page_max"))
    bounds = (running_max_before(page_max, "_page", "_page_max", c0)
              .withColumn("_after", F.greatest(F.col("_before"), F.col("_page_max")))
              .drop("_page_max"))
    first_page = rows.groupBy(HASH).agg(F.min("_page").alias("_first_page"))
    rows = rows.join(bounds, "_page").join(first_page, HASH)
    if state.boundary is not None:
        stored = state.boundary.select(F.col(HASH), F.lit(True).alias("_stored"))
        rows = rows.join(stored, HASH, "left")
    else:
        rows = rows.withColumn("_stored", F.lit(None).cast("boolean"))
    at_before = d == F.col("_before")
    seen = (F.col("_first_page") < F.col("_page")) | ((d == c0) & F.col("_stored").isNotNull())
    candidates = rows.filter((d >= F.col("_before")) & ~(at_before & seen))
    top = candidates.filter(d == F.col("_after")).dropDuplicates(["_page", HASH])
    appended = candidates.filter(d != F.col("_after")).unionByName(top)
    return appended.select(*cols, HASH)


PAGE_BLOCK = 1024


def running_max_before(per_page: DataFrame, page: str, value: str, floor_value) -> DataFrame:
    """Add ``_before``: max(``floor_value``, ``value`` over all earlier pages).

    A two-level prefix maximum: within blocks of ``PAGE_BLOCK`` pages (one
    window partition per block), then across blocks (one row per block), so
    no single task orders every page.
    """
    earlier = Window.unboundedPreceding, -1
    pages = per_page.withColumn("_block", F.floor(F.col(page) / PAGE_BLOCK))
    pages = pages.withColumn("_in_block", F.max(value).over(
        Window.partitionBy("_block").orderBy(page).rowsBetween(*earlier)))
    blocks = pages.groupBy("_block").agg(F.max(value).alias("_block_max"))
    # One row per block of pages: a small unpartitioned window.
    blocks = blocks.withColumn("_blocks_before", F.max("_block_max").over(
        Window.orderBy("_block").rowsBetween(*earlier))).drop("_block_max")
    out = pages.join(blocks, "_block")
    before = F.greatest(floor_value, F.coalesce(F.col("_in_block"), floor_value),
                        F.coalesce(F.col("_blocks_before"), floor_value))
    return out.withColumn("_before", before).drop("_block", "_in_block", "_blocks_before")


def advance(state: CursorState, appended: DataFrame, cursor_col: str) -> CursorState:
    """State after ``appended`` (as returned by ``cursor_append``) was loaded."""
    new_cursor = appended.agg(F.max(cursor_col)).first()[0]
    if new_cursor is None or (state.cursor is not None and new_cursor <= state.cursor):
        new_cursor = state.cursor
    c1 = F.lit(new_cursor).cast(appended.schema[cursor_col].dataType)
    boundary = appended.filter(F.col(cursor_col) == c1).select(HASH)
    if state.boundary is not None and new_cursor == state.cursor:
        boundary = boundary.unionByName(state.boundary.select(HASH))
    return CursorState(new_cursor, boundary.distinct())
