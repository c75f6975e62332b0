"""Write web pages to WARC archives and assemble captures from archives.

Each page becomes a transaction of three records: the response (or a revisit
record if an equal payload is stored elsewhere), the request and the crawl's
metadata.  The last two name the first as concurrent.  Reading parses the records and
brings each transaction together again as one nested row, whichever of its records names which.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.shared import Staging, finished_shuffles_removed, read_table
from larder.session import shared_dir

VERSION = "WARC/1.1"
CRLF = "\r\n"
CONCURRENT = "warc-concurrent-to"
CAPTURE_DATE = "2025-01-01T00:00:00Z"
RECORD_SCHEMA = ("capture_id string, type string, record_id string, target_uri string, date string, "
                 "digest string, http_head string, payload binary, fields map<string,string>")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, uri: str, content_type: str, block: str, **more: str) -> str:
    """One WARC record without its last line feed, which the writer adds."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": CAPTURE_DATE, "WARC-Target-URI": uri,
            **{name.replace("_", "-"): value for name, value in more.items()},
            "Content-Type": content_type, "Content-Length": str(len(block.encode()))}
    return CRLF.join([VERSION, *[f"{name}: {value}" for name, value in head.items()], "", block, "", ""])[:-1]


def page_records(page_id: int | None, url: str | None, html: str, original: int | None) -> list[str]:
    """The records of one page; ``original`` is the page that already stores the same payload, if any."""
    uri = quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
    parts = urlsplit(re.sub(r"[\[\]]", "", uri))
    payload = html.encode()
    response_id, digest = f"<{uuid.uuid4().urn}>", "sha1:" + payload_digest(payload)
    head = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                      f"Content-Length: {len(payload)}", "", ""])
    fields = {"page-id": page_id, "refers-to-page-id": original}
    stated = "".join(f"{name}: {value}{CRLF}" for name, value in fields.items() if value is not None)
    http = "application/http;msgtype="
    if original is None:
        first = record("response", response_id, uri, http + "response", head + html, WARC_Payload_Digest=digest)
    else:
        first = record("revisit", response_id, uri, http + "response", head, WARC_Payload_Digest=digest,
                       WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    request = f"GET {parts.path or '/'} HTTP/1.1{CRLF}Host: {parts.netloc}{CRLF}{CRLF}"
    return [first,
            record("request", f"<{uuid.uuid4().urn}>", uri, http + "request", request, WARC_Concurrent_To=response_id),
            record("metadata", f"<{uuid.uuid4().urn}>", uri, "application/warc-fields", stated,
                   WARC_Concurrent_To=response_id)]


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, pages_per_file: int = 20_000) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files to the folder ``path``.

    Among pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    smallest page_id stores the payload and the others refer to it.  A NULL html is an empty payload.
    Pages without a page_id store their payload themselves.  Rows repeating a page_id all count as that page.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", F.sha2("html", 256).alias("content"), F.octet_length("html").alias("size"))
    digests = digests.where(F.col("page_id").isNotNull() & (F.col("size") >= min_revisit_bytes))
    shared = (digests.groupBy("content").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
              .where("original < last").drop("last"))
    revisits = (digests.join(shared, "content").where("page_id > original")
                .select("page_id", "content", "original").distinct())
    marked = rows.withColumn("content", F.sha2("html", 256)).join(
        revisits.hint("shuffle_hash"), ["page_id", "content"], "left")

    def run(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "original")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([text for row in zip(*columns) for text in page_records(*row)], pa.string())], names=["value"])

    with finished_shuffles_removed(pages.sparkSession):
        (marked.select("page_id", "url", "html", "original").mapInArrow(run, "value string").write
         .option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", 3 * pages_per_file)
         .text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an uncompressed archive, one at a time.

    Only concurrent-to may be repeated; its values are joined with spaces.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            head[name] = f"{head[name]} {value}" if name == CONCURRENT and name in head else value
        yield head, stream.read(int(head["content-length"]))


def read_archive(content: pa.Scalar) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive file, compressed or not."""
    stream = io.BufferedReader(pa.BufferReader(pa.py_buffer(content.as_buffer())))
    return parse_records(gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream)


def transactions(content: pa.Scalar) -> tuple[dict[str, str], set[str]]:
    """For each record id that one archive file has or names, an id that stands for its transaction; and the ids it has.

    Records belong together if a chain of concurrent-to headers, in either direction, leads from one to the other.
    """
    parent: dict[str, str] = {}
    present = set()

    def top(one: str) -> str:
        while (above := parent.setdefault(one, one)) != one:
            parent[one] = parent[above]
            one = above
        return one

    for head, _ in read_archive(content):
        own = head["warc-record-id"]
        present.add(own)
        top(own)
        for other in head.get(CONCURRENT, "").split():
            parent[top(own)] = top(other)
    return {one: top(one) for one in parent}, present


def record_row(head: dict[str, str], block: bytes, capture_id: str) -> tuple:
    """One record in the columns of ``RECORD_SCHEMA``."""
    kind, http_head, payload, fields = head["warc-type"], None, None, None
    if kind == "metadata":
        pairs = [line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if ":" in line]
        fields = [(name.strip(), value.strip()) for name, _, value in pairs]
    elif "application/http" in head.get("content-type", ""):
        top, _, payload = block.partition(b"\r\n\r\n")
        http_head = top.decode("utf-8", "replace")
    else:
        payload = block
    return (capture_id, kind, head["warc-record-id"],
            head.get("warc-target-uri"), head.get("warc-date"),
            head.get("warc-payload-digest", "").removeprefix("sha1:") or None, http_head, payload, fields)


def links_between_files(files: DataFrame) -> DataFrame | None:
    """``node`` and ``component`` of the transactions that name records outside their own file; None if there are none."""
    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                found, present = transactions(content)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.string()),
                     pa.array([one in present for one in found], pa.bool_())], names=["a", "b", "present"])

    staging = Staging(files.sparkSession, "warc-links")
    ids = files.mapInArrow(run, "a string, b string, present boolean")
    absent = staging.write("absent", ids.where("NOT present").select("a", "b"))
    if absent.isEmpty():
        return None
    homes = ids.where("present").select("a", "b").join(absent.select("a").distinct(), "a", "left_semi")
    return connected_components(absent.unionByName(homes), staging, "links")


def read_captures(spark: SparkSession, path: str, records_at_once: int = 1000) -> DataFrame:
    """One nested row per capture in the archives of ``path``, compressed or not.

    Columns: capture_id, capture (the response, revisit or resource record), requests and
    metadata (arrays of the records linked to it as concurrent, possibly empty).
    Links count in both directions, over several steps and between files.
    A transaction that stores several records has a row for each.
    Transactions without a stored record have a NULL capture.
    """
    kinds = [pa.string()] * 7 + [pa.binary(), pa.map_(pa.string(), pa.string())]
    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def run(batches):
        rows = []
        for batch in batches:
            for content in batch.column("content"):
                capture_ids, _ = transactions(content)
                for head, block in read_archive(content):
                    if head["warc-type"] in ("response", "revisit", "request", "metadata", "resource"):
                        rows.append(record_row(head, block, capture_ids[head["warc-record-id"]]))
                    if len(rows) == records_at_once:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    records, links = files.mapInArrow(run, RECORD_SCHEMA), links_between_files(files)
    if links is not None:
        records = (records.join(links.withColumnRenamed("node", "capture_id"), "capture_id", "left")
                   .withColumn("capture_id", F.coalesce("component", "capture_id")))
    one = F.struct("type", "record_id", "target_uri", "date", "digest", "http_head", "payload")
    stored = F.col("type").isin("response", "revisit", "resource")
    grouped = records.groupBy("capture_id").agg(
        F.collect_list(F.when(stored, one)).alias("captures"),
        F.collect_list(F.when(F.col("type") == "request", F.struct("record_id", "http_head"))).alias("requests"),
        F.collect_list(F.when(F.col("type") == "metadata", F.struct("record_id", "fields"))).alias("metadata"))
    return (grouped.select("capture_id", F.explode_outer("captures").alias("capture"), "requests", "metadata")
            .withColumn("capture_id", F.coalesce("capture.record_id", "capture_id")))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture's payload and what it refers to."""
    path = shared_dir(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages"), path)
    captures = read_captures(spark, path)
    fields = F.col("metadata")[0]["fields"]
    length = F.regexp_extract("capture.http_head", r"(?i)content-length: (\d+)", 1).cast("long")
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"), length.alias("payload_bytes"),
        F.col("capture.digest").alias("payload_digest"), F.col("capture.type").alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"))
