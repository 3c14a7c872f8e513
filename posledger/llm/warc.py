"""Deduplicated WARC archives of web pages.

Pages that repeat an earlier payload are stored as revisit records that point to the one
response with that payload. Only headers are grouped by payload digest to decide which record is
which; the archives are then written with fresh headers by Spark's text writer, which separates
rows by the two line breaks that end a WARC record, commits files as a whole and can write to
any shared store.
"""

from __future__ import annotations

from collections.abc import Iterator
from gzip import decompress
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.session import run_folder
from posledger.sources.tables import read_table

END = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000
#: Names of the columns that the archives are read back into.
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _headers(*lines: tuple[str, Column | str]) -> Column:
    """Header lines; those with a null value are left out."""
    own = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in lines]
    return F.concat_ws("\r\n", *own)


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``payload_digest``, ``payload_bytes`` and
    ``refers_to``: the largest page id with the same payload where another page is the response."""
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("payload_digest"),
                       F.octet_length(payload).alias("payload_bytes"))
    shared = (own.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    other = ~F.col("page_id").eqNullSafe(F.col("response_id"))
    return (own.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("response_id").isNotNull() & other, F.col("response_id")))
            .drop("response_id"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record per page to gzip-compressed archives in the new ``folder``."""
    records = resolve_revisits(pages, min_bytes)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("payload_bytes"))), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    address = F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")
    head = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))), ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", F.octet_length("_block")))
    (records.withColumn("_block", block).select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(END), "_block"))
     .write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the payload of each record; payloads of revisits are empty."""
    at, end = 0, END.encode()
    while at < len(archive):
        body = archive.index(end, at) + 4
        lines = archive[at:body - 4].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        stop = body + int(headers["Content-Length"])
        yield headers, archive[archive.index(end, body) + 4:stop]
        at = stop + 4


def _page(record_id: str | None) -> int | None:
    number = (record_id or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``. Size and digest of a response are computed from
    its payload; a revisit takes its size from the response with its digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for headers, payload in parse(decompress(content.as_py())):
                    page, kind = _page(headers["WARC-Record-ID"]), headers["WARC-Type"]
                    if kind == "revisit":
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((page, None, digest, kind, _page(headers["WARC-Refers-To"])))
                    else:
                        rows.append((page, len(payload), sha1(payload).hexdigest(), kind, None))
                if not rows:  # an empty table leaves an empty archive
                    continue
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      [field.split()[0] for field in RECORD.split(", ")])

    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)
    sizes = (records.where("record_type = 'response'").groupBy("payload_digest")
             .agg(F.max("payload_bytes").alias("original_bytes")))
    revisits = (records.where("record_type = 'revisit'").join(sizes, "payload_digest", "left")
                .withColumn("payload_bytes", F.col("original_bytes")))
    return records.where("record_type = 'response'").unionByName(revisits.select(*records.columns))


def archive_pages(pages: DataFrame, folder: str | None = None, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` to deduplicated archives and return what they hold, a row per page.

    Of pages with equal payloads of at least ``min_bytes``, that with the largest id is the
    response and the others revisit it. A null html is an empty payload; a null url leaves the
    target out. Rows that repeat the largest id are all responses. A page without an id revisits
    a page that has one, and is a response otherwise. Other columns are ignored. ``folder`` is a
    new folder, by default one in the cluster's shared folder.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder, min_bytes)
    return read_archives(pages.sparkSession, folder)


def run_archive_pages(spark: SparkSession, base: str) -> DataFrame:
    return archive_pages(read_table(spark, base, "pages"))
