"""Site boilerplate: lines that a host repeats on many of its pages are dropped from them.

Menus, banners and footers are frequent relative to their site, however
rare they are on the web. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import fresh_dir
from farebox.tables import write_parquet

# A line goes when it stands on more than this share of the host's pages, and on so many at least.
# Large sites have a menu and a footer per section, each on a few pages in a hundred.
MAX_SHARE = 0.01
MIN_PAGES = 3

_HIDDEN = r"(?is)<(script|style|noscript)\b[^>]*>.*?</\1\s*>|<!--.*?-->"
_BREAKS = (r"(?i)</?(?:html|head|title|body|main|nav|header|footer|article|section|aside|div|p|ul|ol|li|"
           r"table|tr|td|th|h[1-6]|br|hr|pre|blockquote|form|figure)\b[^>]*>")


def host(url: Column) -> Column:
    """Lower-case host of a URL; NULL where there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def visible_lines(html: Column) -> Column:
    """Lines of text that a page shows, trimmed, without empty ones."""
    text = F.regexp_replace(html, _HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), r"<[^>]*>", "")
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda x: F.trim(x))
    return F.coalesce(F.filter(lines, lambda x: x != ""), F.array().cast("array<string>"))


def drop_site_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE,
                          min_pages: int = MIN_PAGES) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as text without their site's repeated lines.

    Returns page_id, host, n_lines, n_dropped and text, one row per input
    row. Pages without a host belong to no site and keep all lines; NULL or
    empty html gives an empty text. Pages with the same lines count once, so
    an article that a site shows at several addresses stays.

    A host has at most (lines per page / ``max_share``) such lines, however
    many pages it has, so they travel as one short list per host.
    """
    folder = fresh_dir(pages.sparkSession, "site-lines")
    pages = write_parquet(
        pages.select("page_id", host(F.col("url")).alias("host"), visible_lines(F.col("html")).alias("lines")),
        f"{folder}/pages")
    sites = pages.filter("host IS NOT NULL")
    hashes = F.transform("lines", lambda x: F.xxhash64(x))
    different = write_parquet(
        sites.select("host", F.xxhash64("lines").alias("content"), F.array_distinct(hashes).alias("hashes"))
        .dropDuplicates(["host", "content"]), f"{folder}/different")
    each = different.select("host", F.explode("hashes").alias("line"))
    totals = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    frequent = (each.groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line"))
                .filter(F.col("with_line") >= min_pages)
                .join(totals, "host")
                .filter(F.col("with_line") > max_share * F.col("pages"))
                .groupBy("host").agg(F.collect_list("line").alias("repeated")))
    frequent = write_parquet(frequent, f"{folder}/repeated")
    kept = F.when(F.col("own").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains(F.col("own"), F.xxhash64(x))))
    return (pages.join(frequent, "host", "left")
            .select("page_id", "host", "lines", F.array_intersect(hashes, "repeated").alias("own"))
            .select("page_id", "host", "lines", kept.alias("kept"))
            .select("page_id", "host", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))
