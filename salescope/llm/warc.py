"""Web archives in Zstandard-compressed WARC files: written from pages, read back, checked.

An archive starts with a skippable frame that holds a dictionary trained on its own pages.
Each record is one frame compressed with it, so a reader can start at any record. Pages with
equal payloads are stored once: the page with the largest id has the response record, and
the others are revisit records that refer to it.

Spark's text writer writes the archives, one a task, and its binary reader loads them, so
any file system that Spark knows will do. The writer needs a separator between records; an
empty skippable frame is one that every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.workspace import stored

#: Magic number of the skippable frame that holds a WARC dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, as text.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Pages that an archive's dictionary is trained on, and its size in bytes.
SAMPLE_PAGES, DICTIONARY_BYTES = 200, 32_768
STEP = 32_768

_PAGE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string, refers_to_id string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _fields(**named: object) -> bytes:
    return "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in named.items() if v is not None).encode("utf-8")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its payload, but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields(Content_Type="text/html; charset=utf-8", Content_Length=len(payload)) + b"\r\n"
    block = http if refers_to is not None else http + payload
    head = _fields(
        WARC_Type="response" if refers_to is None else "revisit",
        WARC_Record_ID=f"<urn:page:{page_id}>",
        WARC_Date=date,
        WARC_Target_URI=None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        WARC_Payload_Digest=f"sha1:{payload_digest(payload)}",
        WARC_Refers_To=None if refers_to is None else f"<urn:page:{refers_to}>",
        Content_Type="application/http;msgtype=response",
        Content_Length=len(block),
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _named(lines: list[str]) -> dict[str, str]:
    """Header fields by their lower-case names."""
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _page(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> tuple:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, record_id,
    refers_to_id) of a record of any type; a ValueError if the version, a length, the end or the
    digest is wrong.

    The two page ids are null in records that ``record`` didn't make. The payload is the body of
    an HTTP message, else the whole block; a revisit's length is null if its headers lack it."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = _named(lines)
    name, kind, size = (fields.get(f) for f in ("warc-record-id", "warc-type", "content-length"))
    if not re.fullmatch(r"WARC/1\.\d+", version) or not gap or not kind or not re.fullmatch(r"\d+", size or ""):
        raise ValueError(f"not a whole WARC/1 record with a type and a length: {name}")
    if len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"record is not as long as its header says: {name}")
    payload, http = rest[:-4], {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _named(top.decode("latin-1").split("\r\n")[1:])
    told = int(http["content-length"]) if re.fullmatch(r"\d+", http.get("content-length", "")) else None
    method, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if kind == "revisit":
        length = told
    else:
        length, own = len(payload), payload_digest(payload)
        plain = "transfer-encoding" not in http  # else the digest may be of the decoded payload
        if plain and (told not in (None, length) or (method.lower() == "sha1" and digest.upper() != own)) and "warc-truncated" not in fields:
            raise ValueError(f"payload doesn't match its headers: {name}")
        digest = digest or own
    other = fields.get("warc-refers-to")
    return _page(name), fields.get("warc-target-uri"), length, digest or None, kind, _page(other), name, other


def _archive(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    packer = None
    for batch in batches:
        rows = [
            record(page, url, payload or b"", refers_to, date)
            for page, url, payload, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to")))
        ]
        frames = []
        if rows and packer is None:
            try:
                words = zstandard.train_dictionary(DICTIONARY_BYTES, rows[:SAMPLE_PAGES]).as_bytes()
            except zstandard.ZstdError:  # too few or too short pages to train on
                words = rows[0][:DICTIONARY_BYTES]
            frames = [struct.pack("<II", DICTIONARY_FRAME, len(words)) + words]
            packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), write_checksum=True)
        yield pa.record_batch({"frame": pa.array([*frames, *map(packer.compress, rows)] if rows else [], pa.binary())})


def read_frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one for each frame."""
    view, at, words = memoryview(data), 0, None
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError("archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_FRAME:
                words = zstandard.ZstdCompressionDict(data[at + 8 : at + 8 + size])
            at += 8 + size
            continue
        one, parts = zstandard.ZstdDecompressor(dict_data=words).decompressobj(), []
        while not one.eof:
            if at >= len(data):
                raise ValueError("archive ends inside a frame")
            parts.append(one.decompress(view[at : at + STEP]))
            at += min(STEP, len(data) - at) - len(one.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) as archives under ``path``, one a task.

    A null html is an empty payload, and a null url leaves out the target. Empty payloads
    equal each other too. Page ids must be distinct integers; other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    )
    digests = stored(rows.select("page_id", F.sha1("payload").alias("digest")), "warc_digests")
    several = stored(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "warc_digests")
    revisits = digests.join(several, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    frames = rows.join(revisits.hint("merge"), "page_id", "left").mapInArrow(lambda it: _archive(it, date), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One checked row for each record of any archive with a frame a record: the fields of
    ``parse_record``. A damaged record stops the job with its id."""
    names = [c.split()[0] for c in _PAGE.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in _PAGE.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows = [parse_record(r) for r in read_frames(archive.as_py())]
                yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _PAGE)
