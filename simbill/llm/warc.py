"""Web archives (WARC) compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record
is a frame of its own. Archives are written by Spark's text sink, so any file
system that Spark writes to will do and a repeated task leaves no half archive.
The sink's line separator is an empty skippable frame, which readers step over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simbill.llm.storage import sampled, stored

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
#: Skippable frames start with 0x184D2A50 to 0x184D2A5F, little-endian, and a length of four bytes.
SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18", re.DOTALL)
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
#: Pages that the dictionary is trained on, their longest size, and the dictionary's size.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 1 << 16, 1 << 16
#: Payload bytes after which the reader hands on what it has.
FLUSH_BYTES = 8 << 20
#: Bytes in a part of an archive, about, and parts in an archive, so that a reader can hold one.
PART_BYTES, ARCHIVE_PARTS = 2 << 20, 32
NEEDED = (b"warc-type", b"warc-record-id", b"warc-date", b"content-length")

READ_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary, problem string"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages, chosen by a hash; it affects only the size of archives."""
    rows = sampled(pages.select("html").where(F.octet_length("html").between(1, SAMPLE_BYTES)), SAMPLE_PAGES).collect()
    samples = [r.html.encode() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too short samples: their text itself serves
        return b"".join(samples)[:DICTIONARY_BYTES] or b"<html></html>"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_payload: int = 0, date: str = "2024-01-01T00:00:00Z", part_bytes: int = PART_BYTES) -> None:
    """Write every page (page_id, url, html) as a record of the archives below ``path``.

    An archive has ARCHIVE_PARTS parts of about ``part_bytes`` compressed bytes at most.

    Of equal payloads of at least ``least_payload`` bytes the one with the
    largest page_id is a response and the others are revisits of it. NULL html
    is an empty payload. Rows that repeat that page_id are responses too; a
    NULL page_id only ever revisits, or stands alone.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    groups = rows.where(F.octet_length("html") >= least_payload).groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1 and last is not null").select(F.col("sha1").alias("group"), "last"), "repeated-payloads")
    marked = rows.join(repeated, F.col("sha1") == F.col("group"), "left").select(
        "page_id", "url", "html", F.when(F.coalesce("page_id", F.col("last") - 1) != F.col("last"), F.col("last")).alias("refers_to")
    )
    dictionary = train_dictionary(pages)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = lambda *x: pa.RecordBatch.from_arrays([pa.array(x, pa.binary())], ["frame"])
        first = DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        out, size, parts = [first], 0, 0
        for batch in batches:
            ids, urls, refers = (batch.column(k).to_pylist() for k in (0, 1, 3))
            for k, html in enumerate(batch.column(2)):
                payload = html.as_py().encode()
                out.append(packer.compress(_record(ids[k], urls[k], payload, digest(payload), refers[k], date)))
                size += len(out[-1])
                if size >= part_bytes:
                    yield packed(b"".join(out))
                    parts += 1
                    out, size = [first] if parts % ARCHIVE_PARTS == 0 else [], 0
        if out:
            yield packed(b"".join(out))

    # Spark begins another archive after so many parts, just where the dictionary comes again.
    lines = marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    lines.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", ARCHIVE_PARTS).text(path)


def records(archive: bytes) -> Iterator[bytes]:
    """The decoded records of one archive, in order."""
    at, reader = 0, zstandard.ZstdDecompressor()
    view = memoryview(archive)
    while at < len(archive):
        if SKIPPABLE.match(archive, at):
            end = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            if at == 0 and archive[:4] == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:end]))
            at = end
            continue
        frame, out = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            out.append(frame.decompress(view[at : at + 16384]))
            at = min(at + 16384, len(archive)) - len(frame.unused_data)
        yield b"".join(out)


def parsed(record: bytes) -> dict:
    """The fields of a record; ``problem`` names the first header or length that is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in lines)}
    out = dict.fromkeys(("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"))
    missing = [x.decode() for x in NEEDED if not fields.get(x)]
    if not version.startswith(b"WARC/1.") or missing:
        return out | {"problem": f"missing {missing[0]}" if missing else "not a WARC record"}
    number = lambda x: int(m[1]) if (m := re.fullmatch(rb"<urn:page:(-?\d+)>", x)) else None
    out |= {"page_id": number(fields[b"warc-record-id"]), "url": fields.get(b"warc-target-uri", b"").decode(errors="replace"), "record_type": fields[b"warc-type"].decode(errors="replace"), "refers_to": number(fields.get(b"warc-refers-to", b""))}
    if not fields[b"content-length"].isdigit() or len(rest) != int(fields[b"content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "wrong content-length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    named = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha1:").decode(errors="replace")
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(length[1]) if length else None, "payload_digest": named}
    out |= {"payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload}
    return out | {"problem": "wrong payload digest" if named and named != out["payload_digest"] else "wrong payload length" if length and int(length[1]) != len(payload) else None}


def _readable(archive: bytes) -> Iterator[dict]:
    """The records of an archive; where it can't be read any further, one with the problem."""
    try:
        yield from map(parsed, records(archive))
    except (ValueError, zstandard.ZstdError) as err:
        yield parsed(b"") | {"problem": f"broken archive: {err}"}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives below ``path``, validated; revisits have no payload of their own."""
    import_schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                out, size = [], 0
                for record in _readable(archive.as_py()):
                    out.append(record)
                    size += len(record["payload"] or b"")
                    if size > FLUSH_BYTES:
                        yield pa.RecordBatch.from_pylist(out, import_schema)
                        out, size = [], 0
                yield pa.RecordBatch.from_pylist(out, import_schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, READ_SCHEMA)
