"""Web archives: writing pages as WARC records, and assembling captures from them.

A capture is three records: the request, the response (or, for a payload that another page
already holds, a revisit without the payload) and a metadata record. The request and the
metadata name the response in WARC-Concurrent-To. Reading an archive gives one row per record;
assembling joins the records of a capture into one nested row.

Archives are text in UTF-8, so Spark's own writer puts them into any file system it can
reach. A record ends with two line breaks, which serve as the writer's line separator.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import new_folder, read

FILE_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n"

RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, target_uri string, page_id bigint, "
                 "refers_to bigint, payload_digest string, fields map<string,string>, payload binary")
_RECORD_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
                           ("target_uri", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                           ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
                           ("payload", pa.binary())])


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest of a text in upper-case base32."""
    digest = F.sha1(text)
    # Ten hexadecimal digits are eight digits in base 32, which conv writes as 0-9 and A-V.
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record without the two line breaks at its end; headers that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines, length), F.lit(BREAK * 2), block)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write each page as request, response or revisit, and metadata records into a new folder.

    Of pages with equal payloads, the one with the largest page_id is the response, and the
    others revisit it. A NULL html is the empty payload. Rows repeated with that page_id are
    all responses; pages without an id are responses unless a page with an id has the payload.
    Line breaks in a url are percent-encoded. Columns other than page_id, url and html are ignored.
    A file holds about file_bytes before compression, by the mean size of the pages.
    """
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    records_per_file = max(3, int(3 * file_bytes / (mean + 2000)))
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), html.alias("html"), base32_sha1(html).alias("digest"),
                         F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"))
    firsts = (pages.groupBy("digest").agg(F.max("page_id").alias("original")).where("original is not null")
              .select(F.col("digest").alias("d"), "original"))
    page = pages.join(firsts, F.col("digest") == F.col("d"), "left").withColumn("id", F.uuid())
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    ident = F.concat(F.lit("<urn:uuid:"), "id", F.lit(">"))
    common = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              ("WARC-Page-ID", F.col("page_id").cast("string"))]
    other = [("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))), ("WARC-Concurrent-To", ident), *common]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(BREAK * 2))
    response = _record([("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", ident), *common,
                        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
                        ("WARC-Refers-To-Page-ID", F.when(revisit, F.col("original").cast("string"))),
                        ("Content-Type", "application/http; msgtype=response")],
                       F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    request = _record([("WARC-Type", "request"), *other, ("Content-Type", "application/http; msgtype=request")],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{BREAK * 2}")))
    metadata = _record([("WARC-Type", "metadata"), *other, ("Content-Type", "application/warc-fields")],
                       F.concat(F.lit("payloadLength: "), F.octet_length("html").cast("string"), F.lit(BREAK)))
    (page.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed or not, as rows of RECORD_SCHEMA, unpacked one at a time."""
    file = gzip.open(BytesIO(data)) if data[:2] == b"\x1f\x8b" else BytesIO(data)
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {file.tell() - len(version)}")
        lines = [line.decode("utf-8") for line in iter(file.readline, BREAK.encode())]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut off")
        file.read(2 * len(BREAK))
        kind, fields, payload = headers["warc-type"], {}, None
        if headers.get("content-type", "").startswith("application/warc-fields"):
            fields = {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in block.decode("utf-8").split("\r\n") if x)}
        elif kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
        yield {"record_id": headers["warc-record-id"], "record_type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
               "target_uri": headers.get("warc-target-uri"), "page_id": _number(headers.get("warc-page-id")),
               "refers_to": _number(headers.get("warc-refers-to-page-id")), "fields": list(fields.items()), "payload": payload,
               "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode() if payload is not None
               else headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in a folder, with the digest taken from the payload itself."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if len(rows) == 500 or held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, its request, and its metadata records.

    Records belong together when one names the other in WARC-Concurrent-To. A capture may lack
    a request or metadata; records that belong to no response are left out.
    """
    record = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    of = F.col("record_type")
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(F.first(F.when(of.isin("response", "revisit"), record), ignorenulls=True).alias("response"),
                 F.first(F.when(of == "request", record), ignorenulls=True).alias("request"),
                 F.collect_list(F.when(of == "metadata", record)).alias("metadata"))
            .where("response is not null"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from an archive: payload size and digest, and what it revisits."""
    folder = new_folder(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), folder)
    captures = assemble_captures(read_archives(spark, folder, payloads=False))
    return captures.select(F.col("response.page_id").alias("page_id"),
                           F.element_at(F.col("metadata")[0]["fields"], "payloadLength").cast("long").alias("payload_bytes"),
                           F.col("response.payload_digest").alias("payload_digest"),
                           F.col("response.record_type").alias("record_type"), F.col("response.refers_to").alias("refers_to"))
