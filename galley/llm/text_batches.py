"""Run a Python function over whole texts, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts worked on at once, in bytes, so that a task's memory does not grow with the rows of an Arrow batch.
_SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of whole rows that begin within the same ``_SLICE_BYTES`` of the texts in ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for first, end in zip(bounds, bounds[1:]):
        yield batch.slice(first, end - first)


def with_text_columns(docs: DataFrame, columns: Sequence[str], added: str, text_col: str,
                      start: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """``columns`` of ``docs`` plus the ``added`` ones (a DDL list), computed from each row's text.

    ``start`` is called once per task and returns a function from a batch's texts to one
    Arrow array per added column.  A null text arrives as an empty one.  A column of
    ``docs`` named like an added one gives way to it.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in dict.fromkeys(columns) if c.lower() not in {f.name.lower() for f in new.fields}]
    source = docs.select(*[docs[c] for c in kept], docs[text_col].alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (part for whole in batches for part in slices(whole, len(kept))):
            texts = [t or "" for t in batch.column(len(kept)).to_pylist()]
            arrays = [batch.column(i) for i in range(len(kept))] + compute(texts)
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *new.names])

    return source.mapInArrow(run, StructType([docs.schema[c] for c in kept] + new.fields))
