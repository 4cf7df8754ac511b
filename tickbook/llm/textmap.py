"""Runs vectorised functions over the whole texts of a table, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 8 << 20
"""Texts handed to a function at once; one longer text makes a piece of its own."""


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that a result replaces (names compare without case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The UTF-8 bytes of each text; None for a null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[column.offset:column.offset + batch.num_rows + 1].astype(np.int64)
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            stop = min(batch.num_rows, max(start + 1, stop))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame, make: Callable[[], Callable[[list[bytes | None], pa.RecordBatch], list]], fields: str,
    text: str = "text", drop_text: bool = False,
) -> DataFrame:
    """``df`` with the columns that a function computes from each piece's texts.

    ``make`` runs once in every task and returns the function, which takes the texts as
    bytes and their rows, and returns one list or array per field of ``fields`` (a schema
    string). A column of ``df`` with the name of a new field is replaced.
    """
    added = StructType.fromDDL(fields)
    rest = without(df, [f.name for f in added if f.name.lower() != text.lower()])
    source = [f for f in rest.schema if f.name.lower() == text.lower()][0].name
    replaced = drop_text or any(f.name.lower() == text.lower() for f in added)
    kept = [f.name for f in rest.schema if not (replaced and f.name == source)]
    schema = StructType([rest.schema[n] for n in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        function, wanted = make(), to_arrow_schema(added)
        for piece in pieces(batches, source):
            columns = function(text_bytes(piece.column(piece.schema.get_field_index(source))), piece)
            arrays = [piece.column(piece.schema.get_field_index(n)) for n in kept]
            arrays += [pa.array(c, type=f.type) for c, f in zip(columns, wanted, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return rest.mapInArrow(run, schema)


def flat_map_texts(
    df: DataFrame, work: Callable[[Iterator[tuple[list[bytes | None], pa.RecordBatch]]], Iterator[list]],
    fields: str, text: str = "text",
) -> DataFrame:
    """The rows that a generator makes from a partition's pieces (texts, rows).

    The generator yields one list or array per field of ``fields`` at a time.
    """
    schema = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        wanted = to_arrow_schema(schema)
        given = ((text_bytes(p.column(p.schema.get_field_index(text))), p) for p in pieces(batches, text))
        for columns in work(given):
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, wanted, strict=True)], schema=wanted)

    return df.mapInArrow(run, schema)
