"""Web captures written to WARC 1.1 archives and assembled from them again.

A capture is three records: the request, the response (or a revisit of an earlier response with
the same payload) and metadata. Request and metadata name the response in WARC-Concurrent-To.
Records end with two line ends, so Spark's text writer produces the archives on any file
system, with its usual protection against failed and repeated tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import read_table
from .tables import stored

END = "\r\n"
RECORD = ("kind string, record_id string, concurrent_to string, target_uri string, refers_to string, date string, "
          "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base 32: every 5 hexadecimal digits are 4 of its digits."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(text), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(*parts: Column) -> Column:
    """A record id that depends on ``parts`` only."""
    code = F.md5(F.concat_ws("|", *(F.coalesce(p.cast("string"), F.lit("none")) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """One record without its closing line ends; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in headers.items()]
    return F.concat(F.lit("WARC/1.1" + END), F.concat_ws("", *lines), F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit(END + END), block)


def write_captures(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one capture per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives in ``path``.

    Of equal payloads the one with the largest ``page_id`` is written in full and the others
    revisit it; where that id is repeated, one of its rows is. A null ``html`` is an empty
    payload, and a null ``url`` leaves the target out.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    pages = pages.withColumn("key", F.concat_ws("|", "digest", F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    ids = pages.groupBy("digest", "page_id", "key").agg(F.count("*").alias("rows"))
    newest = ids.groupBy("digest").agg(F.max("page_id").alias("first_id"))
    roles = ids.join(newest, "digest").select("key", "first_id")
    same = Window.partitionBy("key").orderBy("url")
    captures = (pages.join(roles, "key").withColumn("copy", F.row_number().over(same))
                .withColumn("revisit", (F.col("copy") > 1) | ~F.col("page_id").eqNullSafe(F.col("first_id"))))
    request, answer, extra = (_urn(F.lit(kind), F.col("page_id"), F.col("digest"), F.col("copy"))
                              for kind in ("request", "response", "metadata"))
    target = F.regexp_replace("url", r"[\r\n]", "%0A")
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": target}
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END + END))
    original = _urn(F.lit("response"), F.col("first_id"), F.col("digest"), F.lit(1))
    response = _record({
        "WARC-Type": F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response")), "WARC-Record-ID": answer,
        **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(F.col("revisit"), original),
        "WARC-Profile": F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }, F.when(F.col("revisit"), head).otherwise(F.concat(head, "html")))
    asked = _record({"WARC-Type": F.lit("request"), "WARC-Record-ID": request, **common, "WARC-Concurrent-To": answer,
                     "Content-Type": F.lit("application/http;msgtype=request")}, F.lit(f"GET / HTTP/1.1{END}{END}"))
    described = _record(
        {"WARC-Type": F.lit("metadata"), "WARC-Record-ID": extra, **common, "WARC-Concurrent-To": answer,
         "Content-Type": F.lit("application/warc-fields")},
        F.concat_ws("", F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(END)),
                    F.when(F.col("revisit"), F.concat(F.lit("refers-to-page-id: "), F.col("first_id").cast("string"), F.lit(END)))))
    records = captures.select(F.concat(asked, F.lit(END + END), response, F.lit(END + END), described))
    records.write.option("lineSep", END + END).option("compression", "gzip").text(path)


def _fields(block: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in block.split(b"\r\n"))
    return {name.decode().lower(): value.strip().decode() for name, found, value in lines if found}


def parse_archive(data: memoryview, payloads: bool) -> Iterator[dict]:
    """The records of one uncompressed archive, cut by their stated lengths."""
    raw, at = data.obj, 0
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        headers = _fields(raw[at:end])
        at, end = end + 4, end + 4 + int(headers["content-length"])
        kind, payload, fields = headers["warc-type"], None, {}
        digest, size = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        if kind in ("response", "revisit"):
            body = raw.index(b"\r\n\r\n", at) + 4
            fields = _fields(raw[at:body])
            size = int(fields.get("content-length", end - body))
            if kind == "response":
                size, found = end - body, base64.b32encode(hashlib.sha1(data[body:end]).digest()).decode()
                if digest not in (None, found):
                    raise ValueError(f"damaged payload in {headers['warc-record-id']}")
                digest, payload = found, raw[body:end] if payloads else None
        elif kind == "metadata":
            fields = _fields(raw[at:end])
        yield {"kind": kind, "record_id": headers["warc-record-id"], "concurrent_to": headers.get("warc-concurrent-to"),
               "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
               "date": headers.get("warc-date"), "payload_digest": digest, "payload_bytes": size,
               "fields": list(fields.items()), "payload": payload}
        at = end + 4


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``; payload digests are verified. One task holds one archive at a time."""
    schema = pa.schema([("kind", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()),
                        ("target_uri", pa.string()), ("refers_to", pa.string()), ("date", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_buffer().to_pybytes()
                if data[:2] == b"\x1f\x8b":
                    data = gzip.decompress(data)
                rows: list[dict] = []
                held = 0
                for record in parse_archive(memoryview(data), payloads):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` (a response or revisit) with its ``request`` and ``metadata``.

    Records are joined through WARC-Concurrent-To; a capture without one of the two has a null there.
    """
    def part(name: str, *kinds: str) -> DataFrame:
        return records.where(F.col("kind").isin(*kinds)).select(
            F.col("record_id" if name == "response" else "concurrent_to").alias("capture"), F.struct("*").alias(name))

    answers = part("response", "response", "revisit")
    return answers.join(part("request", "request"), "capture", "left").join(
        part("metadata", "metadata"), "capture", "left").drop("capture")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back and describe each page's payload."""
    pages = read_table(spark, data_dir, "pages")
    path = work_dir(spark, "archives")
    write_captures(pages, path)
    captures = assemble(stored(read_records(spark, path, payloads=False), "records"))
    kind = pages.schema["page_id"].dataType
    return captures.select(
        F.col("metadata.fields")["page-id"].cast(kind).alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.kind").alias("record_type"), F.col("metadata.fields")["refers-to-page-id"].cast(kind).alias("refers_to"))
