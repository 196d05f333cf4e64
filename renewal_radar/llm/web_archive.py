"""Web pages as WARC archives, and archives as a table of record chunks.

Of pages with equal payloads only the first is written in full; the others become
revisit records that refer to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.llm.tables import new_folder, read_table, stored
from renewal_radar.llm.warc_files import http_head, read_chunks, write_record
from renewal_radar.llm.workers import ship_package

#: Payloads below this size are always written in full.
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"

CHUNKS = """path string, record int, record_id string, record_type string, target_uri string, refers_to string,
    stated_digest string, stated_bytes bigint, chunk int, data binary, bytes_so_far bigint, digest string, last boolean"""


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page (page_id, url, html); a table of the files' paths comes back.

    The payload is the html in UTF-8, empty for null. Among equal payloads of at least 100 bytes
    the page with the smallest page_id is the response, the others revisit it. A null url is
    written as empty. Pages without a page_id aren't written; rows that repeat a page_id each get a
    record of the same kind. ``folder`` must be visible to all executors. Every row of the returned
    table was committed by Spark, so files that a repeated task left behind aren't listed.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"))
    digests = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    digests = stored(digests, "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path = None
        for batch in batches:
            html = batch.column("html").cast(pa.large_binary())
            for k, (page, url, refers_to, digest) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to", "digest")))):
                if file is None:
                    files, root = FileSystem.from_uri(folder)
                    files.create_dir(root, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path, file = f"{folder}/{name}", files.open_output_stream(f"{root}/{name}", compression=None)
                payload = memoryview(html[k].as_buffer())
                fields = {
                    "WARC-Type": "response" if refers_to is None else "revisit",
                    "WARC-Record-ID": f"<{RECORD_ID}{page}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": " ".join((url or "").split()),
                    "WARC-Payload-Digest": f"sha256:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if refers_to is not None:
                    fields |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": PROFILE}
                write_record(file.write, fields, http_head(len(payload)), payload if refers_to is None else payload[:0])
        if file:
            file.close()
            yield pa.record_batch({"path": [path]})

    rows = pages.join(revisits, "page_id", "left").withColumn("digest", F.sha2("html", 256))
    return stored(rows.mapInArrow(written, "path string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of WARC files (a table with the column path) as chunks, one row each.

    ``record`` numbers the records of a file and ``chunk`` the chunks of a record, from 0.
    ``bytes_so_far`` and ``digest`` (SHA-256) cover the payload up to the chunk's end, so the row
    with ``last`` has them for the whole payload. ``stated_digest`` and ``stated_bytes`` are what
    the headers say, which is all that there is of a revisit's payload. A record that its file cuts
    off has no row with ``last``.
    """
    ship_package(paths.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CHUNKS.split(",")]
        schema = pa.schema(list(zip(names, [pa.string(), pa.int32(), *[pa.string()] * 5, pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()])))
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            files, name = FileSystem.from_uri(path)
            waiting, size = [], 0
            with files.open_input_stream(name, compression=None) as file:
                for c in read_chunks(file.read):
                    f = c.fields
                    stated = c.http_fields.get("content-length", "")
                    stated = int(stated) if stated.isascii() and stated.isdigit() and len(stated) < 19 else None
                    row = (path, c.record, f.get("warc-record-id"), f.get("warc-type"), f.get("warc-target-uri"), f.get("warc-refers-to"))
                    row += (f.get("warc-payload-digest"), stated, c.number, c.data, c.bytes_so_far, c.digest, c.last)
                    waiting.append(row)
                    size += len(c.data)
                    if size > 4 << 20 or len(waiting) >= 2000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in waiting], schema)
                        waiting, size = [], 0
            if waiting:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in waiting], schema)

    return paths.select("path").repartition(max(1, paths.count())).mapInArrow(read, CHUNKS)


def _page(record_id: str) -> Column:
    return F.regexp_extract(record_id, rf"<{RECORD_ID}(-?\d+)>", 1).try_cast("bigint")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives, read the archives back and describe each page's payload."""
    chunks = read_archives(write_archives(read_table(spark, source_dir, "pages"), new_folder(spark, "warc")))
    revisit = F.col("record_type") == "revisit"
    return chunks.where("last").select(
        _page("record_id").alias("page_id"),
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("stated_digest", ":", -1)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        F.when(revisit, _page("refers_to")).alias("refers_to"),
    )
