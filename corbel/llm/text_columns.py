"""Adding columns that are computed from one text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Bytes of text looked at together, exceeded by one text at most.
SLAB_BYTES = 1 << 22


def slabs(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in batches of about ``SLAB_BYTES`` of text.

    Afterwards Arrow gives back the memory it keeps, which a worker would hold through all later tasks.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        bounds = [0, *(np.flatnonzero(np.diff(sizes // SLAB_BYTES)) + 1).tolist(), len(sizes)]
        for start, end in zip(bounds, bounds[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    batch = None
    pa.default_memory_pool().release_unused()


def free_name(taken: Sequence[str]) -> str:
    """A column name that none of ``taken`` equals, in any case."""
    names = {c.lower() for c in taken}
    return next(name for i in range(len(names) + 1) if (name := f"_column{i}") not in names)


NewColumns = Callable[[pa.Array], dict[str, pa.Array]]


def add_from_text(
    rows: DataFrame, text: str, added: StructType, compute: NewColumns, keep: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` with the columns ``added``, which ``compute`` derives from a batch of column ``text``.

    ``keep`` names the columns to carry along (all by default), so that a caller who needs only an
    id doesn't send texts back. Columns already named like a new one, in any case, are replaced.
    """
    new = {name.lower() for name in added.names}
    kept = [F.col(f"`{c}`") for c in (rows.columns if keep is None else keep) if c.lower() not in new]
    source = rows.select(*kept, F.col(f"`{text}`").cast("string").alias(free_name(rows.columns)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch.column(batch.num_columns - 1))
            names = batch.schema.names[:-1] + added.names
            yield pa.record_batch(batch.columns[:-1] + [columns[n] for n in added.names], names=names)

    return source.mapInArrow(add, StructType(source.schema.fields[:-1] + added.fields))
