"""Web archives (WARC) of pages: written by many tasks, read back record by record.

A page whose HTTP message is longer than a segment is spread over continuation records, so no
record is large. Readers group these by the record they continue, order them by segment number
and check the total length. Pages with equal payloads are stored once; the others revisit it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sinks.workspace import fresh_folder, staged
from cairn.tables import read_table

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024

CRLF = "\r\n"
# Archives are text files cut here: before the version number that every record begins with.
SEPARATOR = "\r\nWARC/"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
# The profile that the format defines for pages whose payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "origin_id string, segment int, total_bytes long, block binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32: eight letters for each 40 bits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(content: Column, size: int) -> Column:
    """A binary column cut into pieces of ``size`` bytes; empty content is one empty piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(content), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(content, at, F.lit(size)))


def _chunked(payload: Column) -> Column:
    """A payload in chunked transfer framing, as text that holds its bytes."""
    full = F.filter(_pieces(payload, CHUNK_BYTES), lambda piece: F.octet_length(piece) > 0)
    framed = F.transform(
        full, lambda piece: F.concat(F.hex(F.octet_length(piece)), F.lit(CRLF), piece.cast("string"), F.lit(CRLF))
    )
    return F.concat(F.concat_ws("", framed), F.lit("0" + CRLF + CRLF))


def _field(name: str, value: Column) -> Column:
    """A header line; null where ``value`` is, which leaves the line out."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, least_revisited: int = 0) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives at ``path``.

    Of pages with equal payloads of at least ``least_revisited`` bytes, the one with the largest
    ``page_id`` holds the payload and the others revisit it. A null ``html`` is an empty payload, a
    null ``page_id`` comes before all others, and a null ``url`` leaves the address out. Rows that
    repeat a page entirely are written as often, under one record id. Other columns are not read.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    name = F.md5(F.concat_ws(" ", page, F.coalesce("url", F.lit("-")), F.sha1(payload)))
    named = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
        F.concat(F.lit("<urn:page:"), page, F.lit(":"), name, F.lit(">")).alias("record_id"),
    )
    # Small rows, stored, so that Spark can split the join below at a payload that many pages share.
    newest = F.max(F.struct("page_id", "record_id"))["record_id"]
    newest = staged(named.groupBy("digest").agg(newest.alias("newest")), "archive-payloads")

    revisits = (F.col("record_id") != F.col("newest")) & (F.octet_length("payload") >= least_revisited)
    message = F.when(F.col("revisits"), F.lit(HTTP_HEAD + CRLF)).otherwise(
        F.concat(F.lit(HTTP_HEAD + "Transfer-Encoding: chunked" + CRLF + CRLF), _chunked(F.col("payload")))
    )
    joined = named.join(newest, "digest").withColumn("revisits", revisits)
    blocks = joined.withColumn("message", message.cast("binary")).select(
        "*", F.octet_length("message").alias("total"), F.posexplode(_pieces(F.col("message"), segment_bytes)).alias("at", "block")
    )
    first, only = F.col("at") == 0, F.col("total") <= segment_bytes
    last = (F.col("at") + 1) * segment_bytes >= F.col("total")
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(~first, "continuation").when(F.col("revisits"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(first, F.col("record_id")).otherwise(F.replace("record_id", F.lit(">"), F.concat(F.lit(":"), F.col("at") + 1, F.lit(">"))))),
        _field("WARC-Date", now),
        _field("WARC-Target-URI", F.when(first, address)),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _field("WARC-Refers-To", F.when(F.col("revisits"), F.col("newest"))),
        _field("WARC-Profile", F.when(F.col("revisits"), F.lit(SAME_PAYLOAD))),
        _field("WARC-Segment-Number", F.when(~only, F.col("at") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.col("record_id"))),
        _field("WARC-Segment-Total-Length", F.when(~first & last, F.col("total"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", F.octet_length("block")),
    )
    record = F.concat(head, F.lit(CRLF + CRLF), F.col("block").cast("string"), F.lit(CRLF))
    blocks.select(record.alias("value")).write.option("lineSep", CRLF).option("compression", "gzip").text(path)
    return path


def _parsed(first: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a record, by lower-case name, and what follows them."""
    head, _, rest = first.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split(CRLF)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


def _records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in ``(file, text between separators)``.

    A block may hold the separator itself; its stated length tells how many pieces belong to it.
    A block that its file cuts short is returned as far as it goes.
    """
    file, fields, parts, missing = None, None, [], 0
    for name, piece in pieces:
        if fields is not None and name == file and missing > 0:
            parts += [SEPARATOR.encode(), piece]
            missing -= len(SEPARATOR) + len(piece)
            continue
        if fields is not None:
            yield fields, b"".join(parts)[: int(fields["content-length"])]
        file, fields = name, None
        found, rest = _parsed(piece)
        if "content-length" in found:
            fields, parts, missing = found, [rest], int(found["content-length"]) - len(rest)
    if fields is not None:
        yield fields, b"".join(parts)[: int(fields["content-length"])]


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP message, without its transfer framing. A block that is no HTTP message,
    and a body that is not framed as its header says, are returned as they are."""
    if not block.startswith(b"HTTP/"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return body
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _scan(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Records of the archives at ``path`` (:data:`RECORD`): those in segments, or the others with
    their payload for a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        rows, held = [], 0
        # A few rows at a time become Python objects.
        slices = (batch.slice(at, 64) for batch in batches for at in range(0, len(batch), 64))
        pieces = (row for part in slices for row in zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
        number = lambda text: int(text) if text else None
        for fields, block in _records(pieces):
            if ("warc-segment-number" in fields) != segmented:
                continue
            block = block if segmented else http_payload(block)
            keys = ("record-id", "type", "target-uri", "refers-to", "payload-digest", "segment-origin-id")
            row = [fields.get(f"warc-{key}") for key in keys]
            rows.append([*row, number(fields.get("warc-segment-number")), number(fields.get("warc-segment-total-length")), block])
            held += len(block)
            if held > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    text = spark.read.option("lineSep", SEPARATOR).text(path)
    return text.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(run, RECORD)


def join_segments(records: DataFrame) -> DataFrame:
    """One row for each record in segments: ``block`` is the whole block, or null if a segment is
    missing or the total length is not as stated. A record that is stored several times is
    returned as often."""
    origin = F.coalesce("origin_id", "record_id")
    # One shuffle: the numbering of repeated segments and the grouping both stay inside it.
    copies = records.withColumn("origin", origin).repartition("origin").groupBy("origin", "segment").agg(
        F.collect_list(F.struct("total_bytes", "block", "record_type", "target_uri", "refers_to", "payload_digest")).alias("copies")
    )
    copies = copies.select("origin", "segment", F.posexplode("copies").alias("copy", "one"))
    parts = copies.groupBy("origin", "copy").agg(F.array_sort(F.collect_list(F.struct("segment", "one"))).alias("parts"))
    first, last = F.col("parts")[0], F.element_at("parts", -1)
    block = F.concat_ws("", F.transform("parts", lambda part: part["one"]["block"].cast("string"))).cast("binary")
    complete = (first["segment"] == 1) & (last["segment"] == F.size("parts")) & (last["one"]["total_bytes"] == F.octet_length("block"))
    fields = [first["one"][name].alias(name) for name in ("record_type", "target_uri", "refers_to", "payload_digest")]
    joined = parts.select(F.col("origin").alias("record_id"), *fields, "parts", block.alias("block"))
    return joined.select("record_id", *(f for f in joined.columns[1:5]), F.when(complete, F.col("block")).alias("block"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, record_type, target_uri, refers_to, payload_digest, payload)`` of every record
    in the archives at ``path``, gzipped or not; segments are joined and the transfer framing is
    gone. ``payload`` is null if segments are missing.
    """

    @F.arrow_udf("binary")
    def payloads(blocks: pa.Array) -> pa.Array:
        return pa.array((None if b is None else http_payload(b) for b in blocks.to_pylist()), pa.binary())

    joined = join_segments(_scan(spark, path, True)).withColumn("payload", payloads("block")).drop("block")
    return _scan(spark, path, False).withColumnRenamed("block", "payload").select(joined.columns).unionByName(joined)


def payload_digests(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the responses and
    revisits in :func:`read_archives`, measured on the payload; a revisit has the values of the
    page that it refers to, or nulls if that page is not there."""
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+):", 1)
    found = records.where("record_type IN ('response', 'revisit')").select(
        "record_id",
        "record_type",
        F.col("refers_to").alias("shown_by"),
        F.when(F.col("record_type") == "response", F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "response", base32_sha1(F.col("payload"))).alias("payload_digest"),
    )
    found = staged(found, "archive-digests")
    number = lambda name: F.nullif(page(name), F.lit("")).cast("long")
    responses = found.where("record_type = 'response'")
    shown = responses.dropDuplicates(["record_id"]).select(F.col("record_id").alias("shown_by"), "payload_bytes", "payload_digest")
    shown = staged(shown, "archive-responses")
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(shown, "shown_by", "left")
    return responses.unionByName(revisits).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("shown_by").alias("refers_to")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages of a dataset folder, and digest what the archives hold."""
    path = write_archives(read_table(spark, root, "pages"), fresh_folder(spark, "archives"))
    return payload_digests(read_archives(spark, path))
