"""Running a Python function over texts in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts handed to one call of a batch function: enough to amortise its set-up,
# little enough to leave the worker's memory to its intermediate arrays.
BATCH_BYTES = 8 << 20


def _slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``most`` bytes; a longer text is alone."""
    sizes = pc.binary_length(batch.column(column)).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + (size or 0) > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size or 0
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(
    df: DataFrame,
    text: str,
    keep: list[str],
    fields: str,
    function: Callable[[list[bytes]], list],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns with new columns computed from each text.

    ``fields`` declares the new columns as a DDL string.  ``function`` gets
    the UTF-8 texts of a batch (a null text arrives empty) and returns one
    list or array per new column, with one value per text.  It gets at most
    ``batch_bytes`` of text at once, unless one text alone is longer.
    """
    made = T.StructType.fromDDL(fields)
    chosen = df.select(*keep, text)
    schema = T.StructType(chosen.schema.fields[: len(keep)] + made.fields)
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, len(keep), batch_bytes):
                texts = [t or b"" for t in part.column(len(keep)).cast(pa.binary()).to_pylist()]
                columns = function(texts)
                arrays = [part.column(i) for i in range(len(keep))]
                arrays += [pa.array(c, type=f.type) for c, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return chosen.mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a stream of batches so that the texts in ``column`` reach at most ``most`` bytes, one long text aside."""
    for batch in batches:
        yield from _slices(batch, column, most)
