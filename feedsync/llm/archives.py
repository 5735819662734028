"""Write web pages as WARC archives in Zstandard frames, and read such archives.

An archive opens with a skippable frame that holds the compression dictionary; each record
is a frame of its own, so a reader can start at any record. A page whose content another
record already holds becomes a revisit record, which names that record and has no payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.tables import prepare_session, read_table, stored

# Magic numbers of the dictionary's skippable frame and of a Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528

ARCHIVE_BYTES = 8 * 1024 * 1024
DICTIONARY_BYTES = 16 * 1024
SAMPLES = 200
REVISIT_BYTES = 1000
SLICE_BYTES = 16 * 1024

ARCHIVES = "archive string, content binary"
ARCHIVES_ARROW = pa.schema([("archive", pa.string()), ("content", pa.binary())])
RECORDS = (
    "archive string, position long, record_type string, record_id string, url string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string, problem string"
)
RECORDS_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("position", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("problem", pa.string()),
    ]
)


def _record(page: dict, written_at: str) -> bytes:
    """One WARC record; an HTTP header in front of the payload gives the payload's length."""
    payload = page["payload"]
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {written_at}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        # Control characters would end the header line.
        url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
        headers.append(f"WARC-Target-URI: {url}")
    if revisit:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pack(records: list[bytes]) -> bytes:
    """An archive of the given records, with a dictionary if they suffice to make one."""
    dictionary, out = None, []
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:16_384] for r in records[:SAMPLES]])
        dictionary = zstandard.ZstdCompressionDict(trained.as_bytes())
        out.append(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes())
    except zstandard.ZstdError:
        pass  # Too few or too short records; the format allows archives without a dictionary.
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    out += map(compressor.compress, records)
    return b"".join(out)


class BadArchive(ValueError):
    """The archive or one of its records breaks the format."""


def unpack(content: bytes) -> Iterator[bytes]:
    """The content of each frame, read with the dictionary that the archive opens with."""
    view, at, dictionary = memoryview(content), 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_MAGIC:
        (size,) = struct.unpack_from("<I", content, 4)
        if len(content) < 8 + size:
            raise BadArchive("the dictionary is cut short")
        own = bytes(view[8 : 8 + size])
        if own[:4] == struct.pack("<I", FRAME_MAGIC):  # dictionaries may be compressed themselves
            own = zstandard.ZstdDecompressor().decompressobj().decompress(own)
        dictionary, at = zstandard.ZstdCompressionDict(own), 8 + size
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(content):
        frame, parts, start = reader.decompressobj(), [], at
        while not frame.eof:
            if at == len(content):
                raise BadArchive(f"the frame at byte {start} is cut short")
            # What lies behind the frame is handed back as a copy, so little is read at a time.
            piece = view[at : at + SLICE_BYTES]
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise BadArchive(f"unreadable frame at byte {start}: {error}") from error
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    head, gap, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or any(":" not in line for line in lines):
        raise BadArchive("malformed headers")
    return first, {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}, rest


def parse(record: bytes) -> dict:
    """The fields of a record, once its headers, lengths and digest are found to agree."""
    version, headers, rest = _headers(record)
    if not version.startswith("WARC/1."):
        raise BadArchive("not a WARC record")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise BadArchive(f"missing headers: {', '.join(sorted(missing))}")
    length = headers["content-length"]
    if not length.isdecimal() or int(length) + 4 != len(rest) or not rest.endswith(b"\r\n\r\n"):
        raise BadArchive("the record's length differs from its Content-Length")
    out = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"].strip("<>"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
    }
    if not headers.get("content-type", "").startswith("application/http"):
        return out | {"payload": rest[:-4], "payload_bytes": len(rest) - 4}
    _, http, payload = _headers(rest[:-4])
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    out["payload_digest"] = base64.b32decode(digest).hex() if digest else None
    size = http.get("content-length", str(len(payload)))
    if headers["warc-type"] == "revisit":
        return out | {"payload": None, "payload_bytes": int(size)}
    if size != str(len(payload)):
        raise BadArchive("the payload's length differs from its Content-Length")
    if digest and hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        raise BadArchive("the payload differs from its digest")
    return out | {"payload": payload, "payload_bytes": len(payload)}


def write_archives(pages: DataFrame) -> DataFrame:
    """Archives (``archive``, ``content``) with one record per page that has an id.

    Of pages with the same content of 1000 bytes or more, the one with the largest id keeps
    the payload and the others revisit it. A null page is empty; a null address is left out.
    Archives hold about 8 MB of records each. Spark has no writer for raw binary files, so the
    result is a table; its ``content`` is what a ``.warc.zst`` file would hold.
    """
    prepare_session(pages.sparkSession)
    own = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    own = own.withColumn("digest", F.sha1("payload"))
    large = own.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    keepers = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = (
        large.join(keepers.where("least < refers_to").drop("least"), "digest")
        .where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    )
    marked = own.join(revisits, ["page_id", "digest"], "left")
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(records: list[bytes]) -> pa.RecordBatch:
        content = pack(records)
        name = f"{hashlib.sha1(content).hexdigest()}.warc.zst"
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([content])], schema=ARCHIVES_ARROW)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page in batch.to_pylist():
                records.append(_record(page, written_at))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive(records)
                    records, size = [], 0
        if records:
            yield archive(records)

    return marked.mapInArrow(write, ARCHIVES)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of archives given as ``archive`` and ``content``.

    Files come in this form from ``spark.read.format("binaryFile")``. A record that breaks the
    format gives a row that says so in ``problem``; after an unreadable frame the rest of that
    archive is given up, as nothing tells where the next record starts. Null content has no records.
    """

    def rows(name: str, content: bytes) -> Iterator[dict]:
        place = -1
        try:
            for place, record in enumerate(unpack(content)):
                try:
                    yield {"archive": name, "position": place, **parse(record)}
                except ValueError as error:
                    yield {"archive": name, "position": place, "problem": str(error)}
        except (BadArchive, zstandard.ZstdError) as error:
            yield {"archive": name, "position": place + 1, "problem": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for name, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                for row in rows(name, content.as_py()) if content.is_valid else ():
                    held.append(row)
                    size += len(row.get("payload") or b"")
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=RECORDS_ARROW)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=RECORDS_ARROW)

    return archives.select("archive", "content").mapInArrow(read, RECORDS)


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report what each record holds."""
    archives = stored(write_archives(read_table(spark, folder, "pages")), "archives")
    page = F.regexp_extract("record_id", "^urn:page:(-?[0-9]+)$", 1).cast("long")
    referred = F.regexp_extract("refers_to", "^urn:page:(-?[0-9]+)$", 1).cast("long")
    checked = F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(F.raise_error("problem"))
    return read_archives(archives).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", checked.alias("record_type"), referred.alias("refers_to")
    )
