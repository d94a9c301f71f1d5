"""Helpers for running vectorized NumPy and Arrow code in UDFs over size-bounded slices of each batch."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_LENGTH = 1 << 20


def iter_slices(batch: pa.StructArray) -> Iterator[list[pa.Array]]:
    """Yield a batch's field arrays in slices, split at row boundaries by the first field's cumulative length."""
    first_field = batch.field(0)
    lengths = (
        pc.list_value_length(first_field)
        if pa.types.is_list(first_field.type)
        else pc.binary_length(first_field)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_LENGTH)) + 1
    for start, stop in pairwise([0, *split_indices, len(batch)]):
        yield batch[start:stop].flatten()


def map_slices(
    func: Callable[..., object], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. It takes Arrow arrays and returns one value per row.

    The first column must be a string or an array. Each slice holds about ``SLICE_LENGTH`` of its bytes or
    elements, so working memory scales with the largest single value rather than the batch or partition size.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_slices(batch):
                values = func(*arrays)
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    return apply_to_slices(
        F.struct(
            *(column.alias(f"input_{index}") for index, column in enumerate(columns))
        )
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2-D NumPy array to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
