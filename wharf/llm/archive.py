"""Web pages as WARC records in dictionary-compressed Zstandard files.

Every file starts with a skippable frame that holds the dictionary, followed
by one frame per record, so records can be read alone and still share what
web pages have in common.  Spark's text writer and reader store the frames:
the line separator is an empty skippable frame, which decoders ignore.  The
files are ordinary Zstandard streams, split, retried and committed like any
other table, on every store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.textbytes import bounded_sample
from wharf.session import run_folder
from wharf.sources.tables import read_table

#: An empty skippable frame (magic number and length 0), in ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
DICTIONARY_BYTES = 64 << 10
#: Records that the dictionary is trained on, and characters read of each.
DICTIONARY_RECORDS = 1000
DICTIONARY_CHARS = 8 << 10
LEVEL = 6
#: Bytes handed to Spark at once.
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "record_type string, page_id bigint, refers_to bigint, url string, payload_bytes bigint, payload_digest string, payload string"
RECORD_ARROW = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("url", pa.string()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])


def record_uri(page: int) -> str:
    """A custom (version 8) UUID that carries a page's id."""
    h = f"{page & 0xFFFFFFFFFFFFFFFF:016x}"
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15]}00-000000000000>"


def page_of(uri: str) -> int:
    h = uri.removeprefix("<urn:uuid:").replace("-", "")
    value = int(h[:12] + h[13:16] + h[17], 16)
    return value - (1 << 64) if value >> 63 else value


def warc_record(page: int, first: int | None, url: str | None, digest: bytes, payload: bytes, date: str) -> bytes:
    """A response record, or a revisit of page ``first``, which has no payload of its own."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if first is None else http
    kind = ["WARC-Type: response"] if first is None else ["WARC-Type: revisit", f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_uri(first)}"]
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", *kind, f"WARC-Record-ID: {record_uri(page)}", f"WARC-Date: {date}", *([f"WARC-Target-URI: {target}"] if target else []),
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record that :func:`warc_record` wrote."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(rest).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    return {"record_type": fields["WARC-Type"], "page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "refers_to": page_of(fields["WARC-Refers-To"]) if revisit else None, "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else rest.decode()}


def frame(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """One compressed frame that does not contain the separator."""
    mark, out = SEPARATOR.encode(), compressor.compress(record)
    if mark not in out:
        return out
    parts, stream = re.split(b"(?<=" + re.escape(mark[:4]) + b")", record), compressor.compressobj(size=len(record))
    out = b"".join(stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for p in parts) + stream.flush()
    if mark in out:
        raise ValueError("a compressed record contains the frame separator")
    return out


def train_dictionary(pages: DataFrame, key: str, payload: str) -> bytes:
    """A dictionary for pages like a bounded sample of these; empty if there is next to no text."""
    text = F.substring(F.coalesce(payload, F.lit("")), 1, DICTIONARY_CHARS)
    sample = bounded_sample(pages.select(key, text.alias("text")), key, DICTIONARY_RECORDS)
    texts = [warc_record(0, None, None, b"", r["text"].replace(SEPARATOR, "").encode(), "") for r in sample.collect()]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few records to train on: their text itself serves
        dictionary = b"".join(texts)[-DICTIONARY_BYTES:]
    return b"" if SEPARATOR.encode() in dictionary else dictionary


def with_first_page(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with their payload's SHA-1 and, where another page with a smaller id has the same payload, that id."""
    hashed = pages.withColumn("digest", F.unhex(F.sha1(F.col("payload").cast("binary"))))
    shared = hashed.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = hashed.join(shared.where("n > 1").select("digest", "first"), "digest", "left")
    return joined.withColumn("first", F.when(F.col("first") != F.col("page_id"), F.col("first")))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> str:
    """One WARC record per row of ``pages`` in a new folder; returns the folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest key is a response and the others revisit it.  A missing
    payload is written as an empty one, a missing address is left out.  Rows
    that repeat the smallest key are all responses.  Rows without a key are left
    out, as a record is named by it.  Other columns are not archived.
    """
    pages = pages.where(F.col(key).isNotNull())
    dictionary, date = train_dictionary(pages, key, payload), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_first_page(pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")), least_bytes)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=words)
        held, size = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary], 0
        for batch in batches:
            for page, address, text, digest, first in zip(*[batch.column(n) for n in ("page_id", "url", "payload", "digest", "first")], strict=True):
                held.append(frame(compressor, warc_record(page.as_py(), first.as_py(), address.as_py(), digest.as_py(), text.as_py().encode(), date)))
                size += len(held[-1])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                    held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    frames = rows.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
    frames.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(folder)
    return folder


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive that :func:`write_archive` wrote.

    Columns: record_type, page_id, refers_to, url, payload_bytes,
    payload_digest and payload (null for revisits).
    """
    frames = spark.read.option("lineSep", SEPARATOR).text(folder).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    kept = [bytes(r["frame"])[8:] for r in frames.where(is_dictionary).distinct().limit(2).collect()]
    if len(kept) > 1:
        raise ValueError(f"{folder} has files with different dictionaries")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict(kept[0]) if kept and kept[0] else None
        decompressor = zstandard.ZstdDecompressor(dict_data=words)
        held, size = [], 0
        for batch in batches:
            for value in batch.column(0):
                record = decompressor.decompressobj().decompress(value.as_py())
                held.append(parse_record(record))
                size += len(record)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema=RECORD_ARROW)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema=RECORD_ARROW)

    return frames.where(~is_dictionary).mapInArrow(expand, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to an archive in the shared folder and read back from it."""
    folder = write_archive(read_table(spark, data_dir, "pages"), run_folder(spark, "web-archive"))
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
