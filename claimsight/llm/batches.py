"""Helpers for functions that Spark runs over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The two columns that operators on texts read: ``doc_id`` and ``text`` as UTF-8 bytes.

    Null texts become empty. Bytes instead of strings keep invalid UTF-8 from failing a task.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one tuple each; a batch is turned into objects in parts."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 512).columns), strict=True)


def to_batches(records: Iterator[tuple], schema: pa.Schema,
               size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to ``size`` records."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*records, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


class WordCache(dict):
    """Remembers what a function gave for each word; starts anew beyond ``limit`` words."""

    def __init__(self, encode: Callable[[bytes], bytes], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = self.encode(word)
        if len(word) <= 64:
            self[word] = found
        return found
