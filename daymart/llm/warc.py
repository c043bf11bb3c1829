"""Web archives: writing pages (as WARC 1.1) and reading them back (1.0 too).

Spark's own text writer and reader carry the files, so archives may lie in any
store that Spark reaches and large ones are read in splits. A page is an HTTP
response in chunked framing. Long ones are cut into a response record and
continuation records; reading groups these by the record they continue, puts them in
order, checks the total length and undoes the framing. A page with the same payload as another
is written as a revisit of it, without payload."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored

VERSION = b"WARC/1.1\r\n"

#: What stands between the end of one record and the minor version and fields of the next.
BETWEEN = "\r\n\r\nWARC/1."

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

#: Bytes of payload in a chunk, and of a block in one record.
CHUNK, SEGMENT = 8192, 65536

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives label payloads."""
    digits = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing. The archive's version mark is always cut in
    two, so that a page that quotes an archive can't look like a new record."""
    cuts = sorted({*range(0, len(payload), CHUNK), *(m.start() + 2 for m in re.finditer(b"WARC/", payload)), len(payload)})
    return b"".join(b"%X\r\n%s\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:])) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) < size or body[at - 2 : at] != b"\r\n":
            return None
    return None


def payload_of(kind: str | None, block: bytes | None) -> bytes | None:
    """The payload in the whole block of a response; None for other records and broken framing."""
    if kind != "response" or block is None:
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the last line feed, which the text writer adds."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + f"{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def write_pages(pages: DataFrame, path: str, least_shared: int = 0, key: str = "page_id", url: str = "url", html: str = "html", compression: str = "gzip") -> None:
    """Write one record per page to ``path`` (a new folder). A NULL payload is empty.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with
    the largest key becomes the response and the others revisit it. Record ids hold the key and a number that
    tells apart rows with the same key, or none."""
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.regexp_replace(F.col(url).cast("string"), r"\s", "%20").alias("url"),
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.xxhash64(F.col(url), F.col(html))).alias("id"),
        payload.alias("payload"), payload_digest(payload).alias("digest"),
    )
    shared = rows.where(F.octet_length("payload") >= least_shared).groupBy("digest").agg(F.max(F.struct("key", "id")).alias("best")).select("digest", F.col("best.id").alias("first"))
    linked = rows.join(shared, "digest", "left").select("id", "url", "digest", F.when(F.col("first") != F.col("id"), F.col("first")).alias("first"), "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, address, digest, first, body in zip(*(c.to_pylist() for c in batch.columns)):
                fields = {"WARC-Record-ID": f"<{name}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha1:{digest}"}
                if first:
                    out.append(record({"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": f"<{first}>", **fields}, b""))
                    continue
                block = HTTP + chunked(body)
                pieces = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
                fields = {"WARC-Type": "response", "Content-Type": "application/http; msgtype=response", **fields}
                out.append(record(fields | ({"WARC-Segment-Number": 1} if len(pieces) > 1 else {}), pieces[0]))
                for n, piece in enumerate(pieces[1:], 2):
                    total = len(block) if n == len(pieces) else None
                    out.append(record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{n}>", "WARC-Date": fields["WARC-Date"],
                                       "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": n, "WARC-Segment-Total-Length": total}, piece))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    linked.mapInArrow(write, "value binary").select(F.col("value").cast("string")).write.text(path, lineSep="\n", compression=compression)


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of the archives at ``path`` as they stand: their fields, and
    the block, NULL if it is shorter or longer than its record says. With ``payloads`` they have
    ``payload`` instead, that of responses that aren't cut into segments."""
    content = "payload" if payloads else "block"
    names = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Segment-Origin-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length")
    columns = ("record_type", "record_id", "refers_to", "url", "digest", "origin", "segment", "total")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw in batch.column(0).to_pylist():
                head, _, block = raw.partition(b"\r\n\r\n")
                fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
                length = int(fields.get("content-length", -1))
                whole = len(block) >= length >= 0 and not block[length:].strip(b"\r\n")
                block = block[:length] if whole else None
                if payloads:
                    block = payload_of(fields.get("warc-type"), None if "warc-segment-number" in fields else block)
                rows.append((*(fields.get(n.lower(), None) for n in names), block))
            if rows:
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in list(zip(*rows))[:-1]), pa.array([r[-1] for r in rows], pa.binary())], [*columns, content])

    raw = spark.read.text(path, lineSep=BETWEEN).select(F.col("value").cast("binary"))
    return raw.mapInArrow(parse, ", ".join(f"{c} string" for c in columns) + f", {content} binary")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: ``record_id``, ``record_type``,
    ``refers_to``, ``url``, ``digest`` and ``payload``.

    Records cut into segments are put together again. The payload is NULL for a
    revisit, and where a segment is missing, repeated or cut short or the framing is broken."""
    records = read_records(spark, path).withColumns({"segment": F.col("segment").cast("int"), "total": F.col("total").cast("long")})
    pieces = records.where("segment IS NOT NULL").withColumn("origin", F.coalesce("origin", "record_id"))
    # Grouped by origin: never more than one page's segments.
    joined = pieces.groupBy("origin").agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_id", "record_type", "refers_to", "url", "digest")),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("all"), F.max("total").alias("total"),
    ).where("record_id IS NOT NULL")
    # Rows that repeat a page in every field repeat its segments too; each gives its page.
    joined = joined.withColumn("parts", F.array_distinct("all")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.expr("size(all) div size(parts)").cast("int")))))
    in_order = F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    fields = ["record_id", "record_type", "refers_to", "url", "digest"]
    joined = joined.select(*fields, F.when(in_order & (length == F.col("total")), F.transform("parts", lambda p: p["block"])).alias("blocks"))
    # Decoded as they are read, so that no task holds two Python workers.
    single = read_records(spark, path, payloads=True).where("segment IS NULL AND record_type IN ('response', 'revisit')").select(*fields, "payload")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch.column("record_type").to_pylist(), batch.column("blocks").to_pylist())
            payloads = [payload_of(kind, None if blocks is None or None in blocks else b"".join(blocks)) for kind, blocks in pages]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(payloads, pa.binary())], [*fields, "payload"])

    return single.union(joined.mapInArrow(decode, ", ".join(f"{c} string" for c in fields) + ", payload binary"))


def page_of(record_id: Column) -> Column:
    """The page key that a record id holds."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def archived(pages: DataFrame, path: str, **options) -> DataFrame:
    """Write the pages to an archive, read it back and describe each page:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the page that a revisit points to). Length and digest are those of the payload as read; a
    revisit has its response's."""
    write_pages(pages, path, **options)
    read = read_pages(pages.sparkSession, path)
    read = stored(read.select("record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("n"), payload_digest(F.col("payload")).alias("digest")), "archive-pages")
    responses = read.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("n").alias("first_n"), F.col("digest").alias("first_digest")).dropDuplicates(["refers_to"])
    # Only revisits look up a response; the others, all without a reference, would meet in one task.
    revisits = read.where("refers_to IS NOT NULL").join(responses, "refers_to", "left")
    others = read.where("refers_to IS NULL").withColumns({"first_n": F.lit(None).cast("long"), "first_digest": F.lit(None).cast("string")})
    return revisits.unionByName(others).select(
        page_of(F.col("record_id")).alias("page_id"), F.coalesce("n", "first_n").alias("payload_bytes"),
        F.coalesce("digest", "first_digest").alias("payload_digest"), "record_type", page_of(F.col("refers_to")).alias("refers_to"),
    )
