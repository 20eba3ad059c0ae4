"""WARC archives of web pages: written by Spark, normalised for random access, read back by offset.

Spark writes each archive as one gzip stream. Such a monolithic file can
only be read from its start, so ``normalise`` inflates it once, packs every
record as a gzip member of its own and records where each member lies. With
that index a reader fetches any record without the ones before it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import store
from farebox.session import fresh_dir
from farebox.tables import write_parquet

# Payloads below this size are stored in full however often they occur.
MIN_REVISIT_BYTES = 100
RECORD_ID = "urn:page:"
END = "\r\n\r\n"
READ_BYTES = 1 << 20

INDEX = "file string, offset long, length long, record_id string, record_type string"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _lines(fields: list[tuple[str, Column]]) -> Column:
    """Header lines; a field that is NULL is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """One WARC record per page (``page_id``, ``url``, ``html``) in ``folder``/*.txt.gz, one stream a file.

    The payload is the html in UTF-8, empty where NULL. Of pages with equal
    payloads of at least ``MIN_REVISIT_BYTES``, the one with the smallest id
    is stored in full and the others as revisit records that refer to it.
    ``date`` is the crawl time of all pages.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.octet_length(body).alias("bytes"),
                         F.sha2(body, 256).alias("digest"))
    firsts = (pages.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").select("digest", "first"))
    pages = pages.join(firsts, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    urn = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines([
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes").cast("string"))]),
        F.lit(END))
    header = _lines([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(F.col("page_id"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, urn(F.col("first")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string"))])
    record = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(END), http, F.when(revisit, "").otherwise(F.col("html")))
    # A record ends with two line breaks, which Spark's text writer puts between rows.
    pages.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", END).text(folder)


def inflate(packed: memoryview) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, in blocks."""
    stream = zlib.decompressobj(31)
    for at in range(0, len(packed), READ_BYTES):
        block = packed[at:at + READ_BYTES]
        while len(block):
            yield stream.decompress(block)
            block = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    return {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def split_records(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bytes of each WARC record in a stream; holds one record at a time."""
    rest = bytearray()
    for block in blocks:
        rest += block
        at = 0
        while (stop := rest.find(b"\r\n\r\n", at)) >= 0:
            head = fields(bytes(rest[at:stop]))
            end = stop + 4 + int(head["content-length"]) + 4
            if end > len(rest):
                break
            yield head, bytes(rest[at:end])
            at = end
        del rest[:at]
    if rest:
        raise ValueError("the archive ends inside a record")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Archives (``content``: whole gzip files, as Spark's binaryFile reads them) with a member per record.

    The new files and the index table lie in ``folder``, which all executors
    must share. Only files that the index names belong to the result; a task
    that was lost and ran again leaves one that is never read.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(f"{folder}/archives")
        files.create_dir(root)
        for batch in batches:
            for content in batch.column("content"):
                name, offset, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                    for head, record in split_records(inflate(memoryview(content.as_buffer()))):
                        pack = zlib.compressobj(wbits=31)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        rows.append((name, offset, len(member), head["warc-record-id"].strip("<>"),
                                     head["warc-type"]))
                        offset += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*rows)], ["file", "offset", "length", "record_id", "record_type"])

    return write_parquet(archives.select("content").mapInArrow(rewrite, INDEX), f"{folder}/index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records of normalised archives by their index rows; filter the index to fetch single pages.

    A revisit record has no payload of its own; its size and digest are those
    of the response that ``refers_to`` names. Payloads that don't have the
    digest of their header raise an error.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(f"{folder}/archives")
        name = source = None
        for batch in batches:
            rows = []
            for at in batch.to_pylist():
                if at["file"] != name:
                    name = at["file"]
                    source = files.open_input_file(f"{root}/{name}")
                source.seek(at["offset"])
                rows.append(_record(zlib.decompress(source.read(at["length"]), 31), payloads))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [
                        pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()])],
                    [c.split()[0] for c in RECORDS.split(", ")])

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Neighbours in a file go to one task, a file's stretches to several.
    stretch = F.floor(F.col("offset") / F.lit(4 << 20))
    return (index.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
            .mapInArrow(fetch, RECORDS))


def _record(record: bytes, payloads: bool) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    head = fields(head)
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    digest = head["warc-payload-digest"].removeprefix("sha256:")
    page = re.search(r"-?\d+", head["warc-record-id"].replace(RECORD_ID, ""))
    first = re.search(r"-?\d+", head.get("warc-refers-to", ""))
    full = head["warc-type"] == "response"
    if full and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{head['warc-record-id']}: the payload doesn't have its digest")
    return (int(page[0]) if page else None, head.get("warc-target-uri"), head["warc-type"],
            len(payload) if full else int(fields(http)["content-length"]), digest,
            int(first[0]) if first else None, payload if payloads and full else None)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Pages written as archives, normalised and read back, without the payloads."""
    folder = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, f"{folder}/streams")
    streams = pages.sparkSession.read.format("binaryFile").load(f"{folder}/streams")
    return read_records(normalise(streams, folder), folder, payloads=False)
