"""Write pages as WARC archives and read them back through a table of record chunks.

A payload is cut into chunks, rows of record id and chunk number, each with the SHA-256 of the
payload up to its end.  A record that needs more than one chunk becomes a chain of WARC segments (a
``response`` and ``continuation`` records), so neither writing nor reading holds a whole archive or
more than a chunk beyond the payload in its source row.

Archives go through Spark's text writer and reader, which keep bytes as they are, and can lie in any
store that Spark reaches.  The reader cuts a file at the version line that starts each record.  A
payload that holds this line is cut inside it, so that no chunk contains it.  Nor does a chunk or a
header value end in the line's text, as the line break written after it would complete it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
#: What a revisit record refers to: an earlier payload with the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload in one segment, at most.
CHUNK = 1 << 20
#: Shorter payloads are always stored, as a reference to an equal one takes as much room.
MIN_SHARED = 100
_CHUNKS = "chunk_no bigint, data binary, digest string, last boolean"


def _cuts(payload: bytes, chunk: int) -> Iterator[tuple[int, int]]:
    """Chunks of a payload that are short enough and don't hold the version line, also with a line break after them."""
    start, mark = 0, VERSION.encode()
    text = mark.rstrip()
    while True:
        end = min(start + chunk, len(payload))
        at = payload.find(mark, start, end)
        if at >= 0:
            end = at + len(mark) // 2
        elif payload.endswith(text, start, end):
            end -= len(text) // 2
        yield start, end
        if end == len(payload):
            return
        start = end


def chunk_payloads(records: DataFrame, payload: str, chunk: int = CHUNK) -> DataFrame:
    """One row per chunk of each payload, with the record's other columns.

    Adds ``chunk_no`` from 0, ``data``, ``digest`` (SHA-256 of the payload up to the chunk's end) and
    ``last``.  A record's chunks follow each other in one task.  Null payloads are empty, and an empty
    payload is one empty chunk.
    """
    others = [f for f in records.schema.fields if f.name != payload]
    rows = records.select(*(f.name for f in others), F.col(payload).cast("binary").alias(payload))

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select(range(len(others)))
            index, made, size = [], [], 0
            for i, value in enumerate(batch.column(len(others))):
                data, digest = value.as_py() or b"", hashlib.sha256()
                for number, (start, end) in enumerate(_cuts(data, chunk)):
                    part = data[start:end]
                    digest.update(part)
                    index.append(i)
                    made.append((number, part, digest.hexdigest(), end == len(data)))
                    size += len(part)
                    if size >= 8 * chunk:
                        yield _with_chunks(kept, index, made)
                        index, made, size = [], [], 0
            if made:
                yield _with_chunks(kept, index, made)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return rows.mapInArrow(chunked, ", ".join(filter(None, [kept, _CHUNKS])))


def _with_chunks(kept: pa.RecordBatch, index: list[int], made: list[tuple]) -> pa.RecordBatch:
    kept = kept.take(pa.array(index))
    types = (pa.int64(), pa.binary(), pa.string(), pa.bool_())
    columns = [pa.array(c, t) for c, t in zip(zip(*made), types)]
    return pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "chunk_no", "data", "digest", "last"])


def assign_records(pages: DataFrame, page_id: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """Rows of ``page_id``, ``url``, ``payload``, ``digest``, ``size`` and ``refers_to``.

    Of equal payloads with at least ``MIN_SHARED`` bytes, the page with the smallest id is stored and
    the others refer to it.  Rows that repeat that id are stored too, as are pages of a group whose
    ids are all null.
    """
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("bigint").alias("size"))
    shared = rows.where(F.col("size") >= MIN_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = rows.join(shared.where("n > 1").drop("n"), "digest", "left")
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return joined.select("page_id", "url", "payload", "digest", "size", refers.alias("refers_to"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value.  Line breaks would end the header.

    A space follows a value that ends in the version; the reader takes it off again.
    """
    line = F.regexp_replace(F.regexp_replace(value.cast("string"), r"[\r\n]", "%0A"), r"(WARC/1\.1 *)\z", "$1 ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), line, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, chunk: int = CHUNK, **columns: str) -> None:
    """Write one compressed WARC file per task into a new folder."""
    assigned = assign_records(pages, **columns)
    stored = F.when(F.col("refers_to").isNull(), F.col("payload"))
    segments = chunk_payloads(
        assigned.withColumn("payload", stored).withColumnRenamed("digest", "whole").withColumn("record", F.expr("uuid()")), "payload", chunk
    )
    first, single = F.col("chunk_no") == 0, (F.col("chunk_no") == 0) & F.col("last")
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    name = F.when(first, F.col("record")).otherwise(F.expr("uuid()"))
    head = F.concat(
        F.lit(VERSION),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), name, F.lit(">"))),
        _header("WARC-Date", F.lit(f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}")),
        _header("WARC-Profile", F.when(kind == "revisit", F.lit(SAME_PAYLOAD))),
        _header("WARC-Target-URI", F.when(first, F.col("url"))),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), F.col("whole")))),
        _header("WARC-Segment-Number", F.when(~single, F.col("chunk_no") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">")))),
        _header("WARC-Segment-Total-Length", F.when(F.col("last") & ~single, F.col("size"))),
        _header("Payload-Length", F.when(first, F.col("size"))),
        _header("Page-ID", F.when(first, F.col("page_id"))),
        _header("Refers-To-Page-ID", F.when(first, F.col("refers_to"))),
        _header("Content-Length", F.octet_length("data")),
        F.lit("\r\n"),
    )
    record = F.concat(head.cast("binary"), F.col("data"), F.lit("\r\n").cast("binary")).cast("string")
    segments.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str, version: str = "1.1") -> DataFrame:
    """One row per segment: ``record`` and ``chunk_no``, the headers as text columns, and ``data``.

    ``version`` is that of the archives; many public ones have ``1.0``.  Headers that only
    ``write_archives`` sets are null in archives of others.

    A segment whose length differs from its header raises an error: the archive is damaged, or its
    writer left the version line inside a payload.
    """
    rows = spark.read.option("lineSep", f"WARC/{version}\r\n").text(path).where("value != ''")
    split = rows.select(F.col("value").cast("binary").alias("raw"), F.substring_index("value", "\r\n\r\n", 1).alias("head"))

    def header(name: str) -> Column:
        found = F.regexp_extract(F.concat(F.lit("\r\n"), "head", F.lit("\r\n")), rf"(?i)\r\n{name}: ?([^\r\n]*)\r\n", 1)
        return F.when(found != "", F.regexp_replace(found, r"(WARC/1\.1 *) \z", "$1"))

    data = F.expr("substring(raw, octet_length(head) + 5, octet_length(raw) - octet_length(head) - 8)")
    whole = F.octet_length("data") == F.col("length").cast("bigint")
    return split.select(
        F.coalesce(header("WARC-Segment-Origin-ID"), header("WARC-Record-ID")).alias("record"),
        (F.coalesce(header("WARC-Segment-Number").cast("bigint"), F.lit(1)) - 1).alias("chunk_no"),
        header("WARC-Segment-Number").isNull().alias("single"),
        header("WARC-Type").alias("record_type"), header("WARC-Target-URI").alias("url"),
        header("Page-ID").alias("page_id"), header("Refers-To-Page-ID").alias("refers_to"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("declared_digest"),
        header("Payload-Length").cast("bigint").alias("declared_bytes"), header("Content-Length").alias("length"), data.alias("data"),
    ).withColumn("data", F.when(whole, F.col("data")).otherwise(F.raise_error(F.lit("WARC segment with a wrong length")).cast("binary")))


def _joined_digests(chunks: DataFrame) -> DataFrame:
    """Length and SHA-256 of payloads in several chunks, one chunk in memory at a time."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, size, digest = None, 0, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"record": [record], "bytes": pa.array([size], pa.int64()), "digest": [digest.hexdigest()]})

        for batch in batches:
            for name, data in zip(batch["record"], batch["data"]):
                if name.as_py() != record:
                    if digest:
                        yield done()
                    record, size, digest = name.as_py(), 0, hashlib.sha256()
                size += len(data.as_py())
                digest.update(data.as_py())
        if digest:
            yield done()

    ordered = chunks.select("record", "chunk_no", "data").repartition("record").sortWithinPartitions("record", "chunk_no")
    return ordered.mapInArrow(digested, "record string, bytes bigint, digest string")


def read_records(spark: SparkSession, path: str, version: str = "1.1") -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``intact``.

    Length and digest of stored payloads are taken from the bytes read and must agree with the header
    for ``intact``; those of revisits are the ones that the header gives.
    """
    chunks = read_chunks(spark, path, version)
    longer = _joined_digests(chunks.where(~F.col("single")))
    first = chunks.where("chunk_no = 0").withColumns({"own_bytes": F.octet_length("data").cast("bigint"), "own_digest": F.sha2("data", 256)})
    stored = F.col("record_type") == "response"
    return first.drop("data").join(longer, "record", "left").select(
        "page_id", "url", "record_type", "refers_to",
        F.when(stored, F.coalesce("bytes", "own_bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(stored, F.coalesce("digest", "own_digest")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "declared_bytes", "declared_digest",
    ).select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest",
        ((F.col("payload_bytes") == F.col("declared_bytes")) & (F.col("payload_digest") == F.col("declared_digest"))).alias("intact"),
    )
