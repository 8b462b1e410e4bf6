"""Web captures in WARC archives: writing, reading and putting transactions together.

A capture is three records: the request, the response (or a revisit, if an
earlier response had the same payload) and metadata.  The response and the
metadata name the request in ``WARC-Concurrent-To``.

Archives are written and read by Spark's text source with the blank line that
ends a record as line separator, so any file system that Spark knows will do,
and no file is ever held in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.bit_filter import bit_filter, with_test
from changefold.llm.common import stored, whole_text

END = "\r\n\r\n"
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PAGE_URN = "urn:page:"
LARGE_GROUPS = 1000  # fewer groups than this can each hold more than that part of the rows


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as 32 characters; each five hex digits are four of them."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _record(kind: Column, record_id: Column, url: Column, date: str, content_type: str, block: Column, *more: Column) -> Column:
    """A record's text without the blank line that ends it; null headers are left out."""
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"\s", "%20")),
        F.lit(f"WARC-Date: {date}"),
        *more,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(head, F.lit(END), block)


def _with_first(rows: DataFrame, least_bytes: int) -> DataFrame:
    """``rows`` with ``first``, the smallest id that has the payload; null where no other row shares it.

    Only rows with a repeated payload are joined, and those of the most frequent
    payloads without a shuffle, so most payloads never leave their task.
    """
    groups = rows.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    repeated = stored(groups.filter("copies > 1"), "warc")
    is_large = F.col("copies") > (repeated.agg(F.sum("copies")).first()[0] or 0) / LARGE_GROUPS
    large = F.broadcast(repeated.filter(is_large).select("digest", "first"))
    number = F.xxhash64("digest")
    rows = with_test(rows.join(large, "digest", "left"), bit_filter(repeated, number), number, "perhaps")
    # A clear bit is certain.  A row whose bit another payload has set finds no group and keeps a null.
    settled = ~F.col("perhaps") | F.col("first").isNotNull()
    others = rows.filter(~settled).drop("first").join(repeated.select("digest", "first"), "digest", "left")
    return rows.filter(settled).unionByName(others).drop("perhaps")


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
) -> None:
    """Writes three records per row of ``pages`` to gzip archives in the new folder ``path``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, those
    with the smallest id hold the payload, and the others are revisits without
    it.  Null payloads are empty.  Ids must not be null; a null URL is left out.
    """
    payload = whole_text(pages, payload_column)
    rows = pages.select(
        pages[id_column].cast("string").alias("page"),
        pages[id_column].alias("id"),
        pages[url_column].alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        sha1_base32(payload).alias("digest"),
    )
    rows = _with_first(rows, least_revisit_bytes)
    is_revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    rows = rows.withColumn("request", F.concat(F.lit("urn:uuid:"), F.expr("uuid()")))

    together = F.concat(F.lit("WARC-Concurrent-To: <"), F.col("request"), F.lit(">"))
    target = F.coalesce(F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1), F.lit(""))
    ask = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)), F.lit(" HTTP/1.1" + END))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    page_urn = F.concat(F.lit(PAGE_URN), F.col("page"))
    answer = _record(
        F.when(is_revisit, "revisit").otherwise("response"),
        page_urn,
        F.col("url"),
        date,
        "application/http; msgtype=response",
        F.when(is_revisit, http).otherwise(F.concat(http, "payload")),
        together,
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(is_revisit, F.concat(F.lit(f"WARC-Refers-To: <{PAGE_URN}"), F.col("first").cast("string"), F.lit(">"))),
    )
    records = F.array(
        _record(F.lit("request"), F.col("request"), F.col("url"), date, "application/http; msgtype=request", ask),
        answer,
        _record(F.lit("metadata"), F.concat(page_urn, F.lit(":metadata")), F.col("url"), date, "application/warc-fields", F.concat(F.lit("page: "), "page", F.lit("\r\n")), together),
    )
    rows.select(F.explode(records).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


RECORD = pa.schema(
    [("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("url", pa.string())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)
RECORD_TYPE = "record_type string, record_id string, concurrent_to string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def _fields(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parse(header: dict[str, str], block: bytes, keep_payload: bool) -> dict:
    """One row.  Digest and size are of the whole payload; a revisit's come from its headers."""
    import base64
    import hashlib

    kind, payload, size, digest = header.get("warc-type"), None, None, None
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(END.encode())
        if kind == "response":
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        else:
            said = _fields(http).get("content-length", "")
            size = int(said) if said.isdigit() else None
            digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
            payload = None
    elif kind in ("request", "metadata"):
        payload = block
    bare = {k: header[k].strip("<>") if k in header else None for k in ("warc-record-id", "warc-concurrent-to", "warc-refers-to")}
    return {
        "record_type": kind,
        "record_id": bare["warc-record-id"],
        "concurrent_to": bare["warc-concurrent-to"],
        "refers_to": bare["warc-refers-to"],
        "url": header.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if keep_payload else None,
    }


def read_records(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """One row per record of the gzip archives at ``path``.

    A record ends where its ``Content-Length`` says, so payloads may hold blank
    lines or whole records.  A file cut off in the middle of a record is an error.
    """
    lines = spark.read.option("lineSep", END).text(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header, parts, size, rows, held = None, [], 0, [], 0
        for batch in batches:
            for part in batch.column(0):
                piece = part.as_py()
                if header is None:
                    header, parts, size = (_fields(piece) if piece.strip() else None), [], 0
                    continue
                parts.append(piece)
                size += len(piece)
                due = int(header["content-length"])
                if size < due:
                    size += len(END)
                    continue
                # A block that ends in a line break is cut within the blank line after it.
                whole = END.encode().join(parts)
                rows.append(_parse(header, whole[:due], keep_payload))
                held += due * keep_payload
                rest = whole[due + len(END) :]
                header, parts, size = (_fields(rest) if rest else None), [], 0
                if len(rows) >= 2000 or held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                    rows, held = [], 0
        if header is not None:
            raise ValueError(f"record {header.get('warc-record-id')} is cut off")
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, RECORD_TYPE)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with structs ``request``, ``response`` and ``metadata``.

    Records belong together if they name the same request in
    ``WARC-Concurrent-To``.  A missing request or metadata record is null.
    """
    records = stored(records, "warc")
    fields = F.struct(*records.columns)
    answers = records.filter(F.col("record_type").isin("response", "revisit")).select(F.coalesce("concurrent_to", "record_id").alias("key"), fields.alias("response"))
    asked = records.filter("record_type = 'request'").select(F.col("record_id").alias("key"), fields.alias("request"))
    about = records.filter("record_type = 'metadata'").select(F.col("concurrent_to").alias("key"), fields.alias("metadata"))
    return answers.join(asked, "key", "left").join(about, "key", "left").select("request", "response", "metadata")
