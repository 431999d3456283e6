"""Helpers for applying functions to document DataFrames in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from spendscope.schemas import LONG, make_schema

BINARY = BinaryType()

# Zero-based, half-open word ranges within a text.
SPANS = ArrayType(make_schema(start=LONG, end=LONG))

# Target bytes of text that a task processes at a time. Documents are never split, so a slice may exceed this.
SLICE_BYTES = 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]


class PassthroughColumns:
    """Passes input columns through an operator under temporary aliases to avoid column name collisions."""

    def __init__(self, docs: DataFrame, *used_cols: str):
        self._aliases = {
            name: name.lower() if name.lower() in used_cols else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        }
        positional = docs.toDF(
            *[f"carried_{index}" for index in range(len(docs.columns))]
        )
        indices = {name: index for index, name in enumerate(docs.columns)}
        self.rows = positional.select(
            *[
                positional[indices[name]].alias(alias)
                for name, alias in self._aliases.items()
            ]
        )

    def restore(
        self, rows: DataFrame, *result_names: str, **results: Column
    ) -> DataFrame:
        """Restore the names of the input columns still in ``rows``, and add or overwrite the given result columns."""
        results = {name: F.col(name) for name in result_names} | results
        input_cols = {
            name.lower() if name.lower() in results else name: F.col(alias)
            for name, alias in self._aliases.items()
            if alias in rows.columns
        }
        return rows.select(
            *[column.alias(name) for name, column in (input_cols | results).items()]
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]
            # Arrow's allocator would otherwise retain the slice's memory, and workers are reused across tasks.
            pa.default_memory_pool().release_unused()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches and convert its output to ``schema``."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows``. A slice may produce any number of output rows."""
    return map_partitions(
        rows, lambda batches: map(func, slice_batches(batches, max_bytes)), schema
    )


def apply_arrow_udf(
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    *input_cols: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct column from ``text`` and ``input_cols``, slice by slice. No other column leaves the JVM."""
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def process_batch(rows: pa.Array) -> pa.Array:
        slices = slice_batches([pa.RecordBatch.from_struct_array(rows)], max_bytes)
        results = [
            pa.RecordBatch.from_pydict(func(batch_slice), arrow_schema)
            for batch_slice in slices
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for each referenced field.
    return process_batch.asNondeterministic()(F.struct("text", *input_cols))


def fields(struct_col: str, schema: StructType) -> dict[str, Column]:
    """Return the fields of a struct column, keyed by name."""
    return {name: F.col(struct_col)[name] for name in schema.names}
