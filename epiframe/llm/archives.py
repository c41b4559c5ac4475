"""Convert legacy ARC web archives to WARC, and read WARC back.

An ARC file opens with a version block that names the fields of all later
record headers; the last field is the length of what follows.  The converter
reads records by those declared fields and lengths and writes what WARC wants
beside them: record ids, ISO dates, record types and payload digests.  A
payload that was captured before is written once; its other captures become
revisit records that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import broadcast_if_small, stored

ARC_FIELDS = "record_id string, uri string, ip string, date string, type string, head binary, payload binary, digest string"
WARC_FIELDS = "record_id string, uri string, date string, type string, refers_to string, head binary, payload_bytes long, digest string"
# Bytes of payload handed over at a time.
BATCH = 16_000_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _plain(content: bytes | None) -> bytes:
    content = content or b""
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with the blank line that ends it, and payload; no head if it isn't HTTP."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[:end + 4], block[end + 4:])


def iso_date(digits: str) -> str:
    """An ARC date of 4 to 14 digits as an ISO time; missing parts are the earliest."""
    full = digits + "00000101000000"[len(digits):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def arc_parts(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, block and offset of every record of an uncompressed ARC file.

    Version blocks set the field names for the records after them and are not
    returned.  A header that doesn't fit its version raises ValueError.
    """
    at, names = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        stop = content.find(b"\n", at)
        line = content[at:stop if stop >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        version = line.startswith("filedesc:")
        values = line.rsplit(" ", 4 if version else len(names) - 1)  # only the URL may hold blanks
        if stop < 0 or not values[-1].isdigit() or (not version and len(values) != len(names)):
            raise ValueError(f"no ARC record header at byte {at}: {line[:80]!r}")
        block = content[stop + 1:stop + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError(f"the ARC record at byte {at} ends early")
        if version:
            names = block.split(b"\n")[1].decode().split()
        else:
            yield dict(zip(names, values, strict=True)), block, at
        at = stop + 1 + int(values[-1])


def _in_batches(rows: Iterator[tuple], columns: list[str], size) -> Iterator[pd.DataFrame]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH:
            yield pd.DataFrame(held, columns=columns)
            held, total = [], 0
    yield pd.DataFrame(held, columns=columns)


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def arc_records(files: DataFrame) -> DataFrame:
    """Read records from ARC files given as ``files(path, content)``, gzipped or not.

    Record ids are made from file name and offset, so every read gives the same.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for frame in frames:
                for path, content in zip(frame["path"], frame["content"], strict=True):
                    name = path.rsplit("/", 1)[-1]
                    for field, block, at in arc_parts(_plain(content)):
                        head, payload = _split_http(block)
                        yield (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>", field["URL"],
                               field["IP-address"], iso_date(field["Archive-date"]),
                               "response" if head else "resource", head, payload, payload_digest(payload))
        yield from _in_batches(rows(), _names(ARC_FIELDS), lambda r: len(r[6]))
    return files.select("path", "content").mapInPandas(read, ARC_FIELDS)


def originals(records: DataFrame, rank: Column, least: int = 0) -> DataFrame:
    """For each payload of at least ``least`` bytes captured more than once: its record of highest rank."""
    first = F.max(F.struct(rank.alias("rank"), "record_id", "uri", "date"))
    return records.where((F.col("type") == "response") & (F.octet_length("payload") >= least)).groupBy("digest").agg(
        F.count("*").alias("n"), first.alias("first")).where("n > 1").select("digest", "first")


def write_warc(files: DataFrame, path: str, rank: Column, least: int = 0) -> None:
    """Convert ARC ``files`` to gzipped WARC files under ``path``.

    ``rank`` is an expression over the records (see ``arc_records``) that says
    which of several equal payloads is kept: the one ranked highest, ties by
    record id.  Payloads below ``least`` bytes are always written in full.
    """
    records = arc_records(files)
    known = broadcast_if_small(stored(originals(records, rank, least), "originals"))
    joined = records.join(known, "digest", "left")
    revisit = F.coalesce((F.col("record_id") != F.col("first.record_id")) & (F.col("type") == "response")
                         & (F.octet_length("payload") >= least), F.lit(False))
    text = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = text(
        "WARC/1.0\r\nWARC-Type: ", F.when(revisit, "revisit").otherwise(F.col("type")),
        "\r\nWARC-Record-ID: ", F.col("record_id"), "\r\nWARC-Date: ", F.col("date"),
        "\r\nWARC-Target-URI: ", F.col("uri"), "\r\nWARC-IP-Address: ", F.col("ip"),
        "\r\nWARC-Payload-Digest: sha1:", F.col("digest"),
        F.when(revisit, text("\r\nWARC-Refers-To: ", F.col("first.record_id"),
                             "\r\nWARC-Refers-To-Target-URI: ", F.col("first.uri"),
                             "\r\nWARC-Refers-To-Date: ", F.col("first.date"),
                             "\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")).otherwise(""),
        F.when(F.col("type") == "response", "\r\nContent-Type: application/http; msgtype=response").otherwise(""),
        "\r\nContent-Length: ", F.octet_length(block).cast("string"), "\r\n\r\n")
    # A text file whose lines end in two line breaks is a WARC file: each line is a record.
    joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_parts(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of every record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:max(end, at)].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        field = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(field["content-length"])
        yield field, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def warc_records(files: DataFrame) -> DataFrame:
    """Read records from WARC files given as ``files(path, content)``, gzipped or not.

    ``digest`` is that of the full payload; one that doesn't fit the bytes at
    hand raises ValueError.  A revisit has no payload of its own, so its
    ``payload_bytes`` is null here; ``resolved`` fills it in.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for frame in frames:
                for content in frame["content"]:
                    for field, block in warc_parts(_plain(content)):
                        head, payload = _split_http(block)
                        digest = field["warc-payload-digest"].removeprefix("sha1:")
                        revisit = field["warc-type"] == "revisit"
                        if not revisit and payload_digest(payload) != digest:
                            raise ValueError(f"{field['warc-record-id']} doesn't have the payload its digest names")
                        yield (field["warc-record-id"], field["warc-target-uri"], field["warc-date"], field["warc-type"],
                               field.get("warc-refers-to"), head, None if revisit else len(payload), digest)
        for batch in _in_batches(rows(), _names(WARC_FIELDS), lambda r: 1000):
            yield batch.astype({"payload_bytes": "Int64"})
    return files.select("path", "content").mapInPandas(read, WARC_FIELDS)


def resolved(records: DataFrame) -> DataFrame:
    """Give revisits the payload size of the record they refer to, and that record's head as ``first_head``."""
    named = records.where("type <> 'revisit'").select(F.col("record_id").alias("refers_to"), F.col(
        "payload_bytes").alias("first_bytes"), F.col("head").alias("first_head"))
    return records.join(named, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "first_bytes")).drop("first_bytes")
