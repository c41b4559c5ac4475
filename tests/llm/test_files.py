"""Token files cut anywhere and ARC archives of both versions, as exact round trips."""

from __future__ import annotations

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm.archives import arc_parts, arc_records, iso_date, payload_digest, resolved, warc_parts, warc_records, write_warc
from epiframe.llm.token_files import document_tokens


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_documents_across_blocks_and_parts(spark, block):
    rng = np.random.default_rng(block)
    rows, expected = [(None, 0, None), ("empty", 0, b""), ("open", 0, np.array([5, 6], "<u2").tobytes())], {("open", 0): 2}
    for stream in ("a", "b"):
        sizes = [0, 0, *rng.integers(0, 30, 20).tolist(), 300]
        flat = np.concatenate([np.append(rng.integers(3, 60000, n), 2) for n in sizes]).astype("<u2")
        expected |= {(stream, i): n for i, n in enumerate(sizes)}
        cuts = np.sort(rng.integers(0, len(flat), 6))
        rows += [(stream, i, part.tobytes()) for i, part in enumerate(np.split(flat, cuts))]
    files = spark.createDataFrame(rows, "stream string, part long, content binary")
    got = {(r.stream, r.document): r.n_tokens for r in document_tokens(files, end=2, block=block).collect()}
    assert got == expected
    assert document_tokens(files.limit(0), end=2).count() == 0


V1 = b"1 0 Org\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version: bytes, blocks: list[bytes]) -> bytes:
    more = b" 200 - - 0 x.arc" if version is V2 else b""
    out = b"filedesc://x.arc 0.0.0.0 2001 text/plain %d\n%s\n" % (len(version), version)
    for i, b in enumerate(blocks):
        out += b"http://x/%d a 10.0.0.1 20010203040506 text/html%s %d\n%s\n" % (i, more, len(b), b)
    return out


def http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: s\r\n\r\n" + payload


def test_archives_round_trip(spark, tmp_path):
    tricky = "é\r\n\r\nWARC/1.0\r\n\r\nfiledesc://x 1 2\n".encode() + bytes(range(256))
    one, two = [http(b"same"), http(tricky), http(b""), b"not http"], [http(b"same"), http(b""), http(b"same"), b"not http"]
    files = spark.createDataFrame([("f/1.arc", arc(V1, one)), ("f/2.arc.gz", gzip.compress(arc(V2, two))), ("f/3.arc", b""),
                                   ("f/4.arc", None)], "path string, content binary")
    records = arc_records(files)
    assert {(r.uri, r.ip, r.date) for r in records.collect()} == {
        (f"http://x/{i} a", "10.0.0.1", "2001-02-03T04:05:06Z") for i in range(4)}
    write_warc(files, f"{tmp_path}/warc", rank=F.col("uri"), least=1)
    written = spark.read.format("binaryFile").load(f"{tmp_path}/warc")
    got = resolved(warc_records(written)).collect()
    payloads = [b.split(b"\r\n\r\n", 1)[1] if b.startswith(b"HTTP") else b for b in one + two]
    assert sorted((r.digest, r.payload_bytes) for r in got) == sorted((payload_digest(p), len(p)) for p in payloads)
    same = [r for r in got if r.digest == payload_digest(b"same")]
    kept = [r for r in same if r.type == "response"]
    assert len(same) == 3 and [r.uri for r in kept] == ["http://x/2 a"]
    assert {r.refers_to for r in same if r.type == "revisit"} == {kept[0].record_id}
    assert sorted(r.type for r in got) == ["resource"] * 2 + ["response"] * 4 + ["revisit"] * 2
    blocks = [b for f in written.collect() for _, b in warc_parts(gzip.decompress(f.content))]
    assert http(tricky) in blocks
    assert arc_records(files.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    assert iso_date("2001") == "2001-01-01T00:00:00Z" and iso_date("200112") == "2001-12-01T00:00:00Z"
    for bad in (b"http://x 1 2 3", b"http://x 10.0.0.1 2001 text/html 50\nshort"):
        with pytest.raises(ValueError):
            list(arc_parts(bad))
