"""Token counts of the documents in flat token files that have no index.

Such a file holds token ids of fixed width, one document after another, each
closed by an end-of-document id.  Files are searched in blocks.  A block knows
only how many ends it holds and how many tokens lie between them; a prefix sum
of the ends over all earlier blocks numbers its documents, and parts of a
document that fall into several blocks, or files, add up under its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.common import stored

BLOCK = 1 << 20


def block_parts(tokens: np.ndarray, end: int) -> tuple[np.ndarray, int]:
    """Tokens before, between and after the ends in a block, and the number of ends."""
    at = np.flatnonzero(tokens == end)
    return np.diff(np.concatenate([[-1], at, [len(tokens)]])) - 1, len(at)


def document_tokens(files: DataFrame, end: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """Count the tokens of every document: (stream, document, n_tokens).

    ``files(stream, part, content)`` holds little-endian ids of ``width``
    bytes.  The parts of a stream, in order, are one flat file cut anywhere
    between tokens; a part must fit a task's memory.  Documents are numbered
    from 0 within their stream, and their end ids don't count.  Two ends in a
    row enclose a document of 0 tokens; tokens after the last end are a document
    too.  Null and empty parts hold nothing.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream, part, content in zip(*batch.columns, strict=True):
                # The tokens are read where Arrow holds them, without a copy of the part.
                tokens = np.frombuffer(content.as_buffer() or b"", f"<u{width}")
                for i in range(0, len(tokens), block):
                    sizes, ends = block_parts(tokens[i:i + block], end)
                    same = lambda x: pa.repeat(x, len(sizes))
                    yield pa.record_batch([same(stream), same(part), same(i // block), same(ends), np.arange(len(sizes)), sizes],
                                          ["stream", "part", "block", "ends", "at", "n"])

    parts = stored(files.select("stream", F.col("part").cast("long"), "content").mapInArrow(
        search, "stream string, part long, block long, ends long, at long, n long"), "parts")
    place = Window.partitionBy("stream").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.where("at = 0").select("stream", "part", "block", F.coalesce(
        F.sum("ends").over(place), F.lit(0)).alias("before"))
    # What follows a block's last end belongs to the next document, if there is any of it.
    real = parts.where("at < ends or n > 0")
    return real.join(before, ["stream", "part", "block"]).groupBy(
        "stream", (F.col("before") + F.col("at")).alias("document")).agg(F.sum("n").alias("n_tokens"))
