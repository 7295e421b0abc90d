"""Reading a text column in tasks: Arrow slices of bounded size and their raw UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripscope.session import ship_package

#: Text bytes that one slice holds at most, unless a single text is longer.
SLICE_BYTES = 4 << 20


def documents(frame: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The id and text of each row as ``id`` and ``text``; other columns, whatever their names, stay behind."""
    return frame.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *more)


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets of its texts in them; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return found[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of at most ``size`` text bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = raw(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def column(values: object, kind: pa.DataType) -> pa.Array:
    """Values as an Arrow array of the given type."""
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def per_slice(frame: DataFrame, work: Callable[[pa.RecordBatch], dict | None], schema: str | StructType, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work``, which returns the columns of ``schema`` for one slice of rows, to every row."""
    ship_package(frame.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=size):
            if made := work(part):
                yield pa.RecordBatch.from_arrays([column(made[f.name], f.type) for f in fields], schema=fields)

    return frame.mapInArrow(run, schema)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(i) if i in plain else chr(next(other)) for i in range(256)]
