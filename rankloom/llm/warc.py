"""Crawled pages as WARC archives, compressed by Zstandard with a dictionary of their own.

Each archive is a file that starts with its dictionary in a skippable frame; every record after it is a
frame by itself.  Spark's text writer lays the frames down, so that files are committed like any other output and
may lie in any store that Spark reaches: what it writes between two "lines" is an empty skippable
frame, which every Zstandard decoder passes over.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored

_EMPTY_FRAME = "P*M\x18\0\0\0\0"
_DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_ID = "<urn:page:{}>"
_SALTS = 32
_BATCH_BYTES = 16_000_000
_LARGEST_WINDOW = 1 << 31


def repeated_payloads(pages: DataFrame, smallest: int = 100) -> tuple[DataFrame, int]:
    """Pages that repeat another's html, and the bytes of all html.

    The rows hold ``page_id`` and ``repeats``, pairs of a payload's digest and the smallest page with it.
    Payloads under ``smallest`` bytes repeat nothing, nor do rows without an id.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    known = stored(pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("size")), "payload_digests")
    large = known.where((F.col("size") >= smallest) & F.col("page_id").isNotNull())
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    # One payload may fill a third of the crawl, so its pages meet copies of its only row.
    spread = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    met = large.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int")).join(spread, ["digest", "salt"])
    repeats = met.where("page_id > first").groupBy("page_id").agg(F.collect_set(F.struct("digest", "first")).alias("repeats"))
    return repeats, known.agg(F.sum("size")).first()[0] or 0


def warc_record(kind: str, fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """One uncompressed WARC record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in [("WARC-Type", kind), *fields, ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: object, url: str | None, html: bytes, repeats: list[dict] | None, date: str) -> bytes:
    """The record of a page: a response with its html, or a revisit that names the response."""
    digest = sha256(html).hexdigest()
    refers_to = next((pair["first"] for pair in repeats or () if pair["digest"] == digest), None)
    # A line break in an address would end the header.
    safe_url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or _NO_URL)
    fields = [("WARC-Record-ID", _ID.format("" if page_id is None else page_id)), ("WARC-Date", date), ("WARC-Target-URI", safe_url),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    head = _HTTP_HEAD.format(len(html)).encode()
    if refers_to is None:
        return warc_record("response", fields, head + html)
    return warc_record("revisit", [*fields, ("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", _ID.format(refers_to))], head)


def train_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary learned from records, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def compress_archive(batches: Iterable[list[bytes]], date: str, level: int, dictionary_bytes: int, sample_bytes: int) -> Iterator[list[bytes]]:
    """The frames of one archive, from the records that belong in it."""
    batches, sample, held = iter(batches), [], 0
    for batch in batches:
        sample += batch
        held += sum(map(len, batch))
        if held >= sample_bytes:
            break
    if not sample:
        return
    dictionary = train_dictionary(sample, dictionary_bytes)
    if dictionary:
        content = dictionary.as_bytes()
        yield [_DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content]
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    info = warc_record("warcinfo", [("WARC-Record-ID", _ID.format("archive")), ("WARC-Date", date), ("Content-Type", "application/warc-fields")],
                       b"format: WARC File Format 1.1\r\n")
    for batch in chain([[info], sample], batches):
        yield [compressor.compress(record) for record in batch]


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 64_000_000, level: int = 9, dictionary_bytes: int = 65_536,
                   sample_bytes: int = 8_000_000, date: str | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives of about ``archive_bytes`` of html into the new folder ``path``.

    Of pages with the same html of 100 bytes or more, the one with the smallest ``page_id`` is a response and the others
    are revisits of it; rows that share that id are responses alike.  A null html is empty, a null url becomes
    ``about:blank``, and a page without an id is a response that none refers to.  The dictionary is learned
    from the archive's first ``sample_bytes``; all records are written.  ``date`` is the time of the crawl (default: now).
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    repeats, total = repeated_payloads(pages)
    archives = max(1, math.ceil(total / archive_bytes))
    content = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")).repartition(archives, "page_id")
    # Stored first, so that the join is planned by their true size and html is dealt out once.
    rows = content.join(stored(repeats, "repeated_payloads"), "page_id", "left")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ([page_record(*row, date) for row in zip(*(column.to_pylist() for column in batch.columns))] for batch in batches)
        for frames in compress_archive(records, date, level, dictionary_bytes, sample_bytes):
            yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])

    frames = rows.select("page_id", "url", "html", "repeats").mapInArrow(archived, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path)


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a ``.warc.zst`` archive."""
    dictionary = None
    if content[:4] == _DICTIONARY_FRAME:
        learned = content[8:8 + int.from_bytes(content[4:8], "little")]
        if learned[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
            learned = zstandard.ZstdDecompressor().decompressobj().decompress(learned)
        dictionary = zstandard.ZstdCompressionDict(learned)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary, max_window_size=_LARGEST_WINDOW)
    stream = io.BufferedReader(decompressor.stream_reader(io.BytesIO(content), read_across_frames=True), 1 << 18)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record starts with its version, not with {version[:20]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))
        stream.read(4)


_RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _page(fields: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].partition(":")[2]
    length = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", head)[1])
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
    return (fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields.get("warc-refers-to"), digest, length,
            None if revisit else payload)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), _RECORDS)], schema=_RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives in ``path``, a row each.

    Payloads are checked against their digests.  A revisit has no payload; its digest and length are those of
    the response that ``refers_to`` names.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value.as_py() for batch in batches for value in batch["content"]):
            rows, size = [], 0
            for fields, block in archive_records(content):
                if fields["warc-type"] not in ("response", "revisit"):
                    continue
                rows.append(_page(fields, block))
                size += len(block) + 500
                if size >= _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        records, "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary")
