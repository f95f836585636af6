"""Add columns to rows whose other columns may have any name."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pulselake.llm.arrays import iter_slices_by_size

SLICE_BYTES = 2 * 2**20


def encode_utf8(column: str) -> Column:
    """The bytes of a text column; none for null."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def get_temp_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that ``rows`` do not have."""
    taken = {name.lower() for name in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of the struct ``record`` as a column, in place of any of that name.

    The struct passes through a generator, so it is computed once however its fields are filtered later.
    """
    name = get_temp_column_name(rows, "record")
    nested = rows.withColumn(name, F.explode(F.array(record)))
    return nested.withColumns(
        {field: nested[name][field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def apply_batch_udf(
    compute: Callable[..., pa.Array | list],
    returns: str,
    values: Column,
    *others: Column,
) -> Column:
    """Apply ``compute`` to Arrow arrays of the non-null bytes or lists ``values``, and of ``others``.

    It gets about ``SLICE_BYTES`` at a time, or one longer value, which bounds its working memory.
    """
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices_by_size(
                _get_value_lengths(batch.field(0)), SLICE_BYTES
            ):
                yield pa.array(compute(*batch[part].flatten()), arrow_type)

    return F.arrow_udf(in_slices, result_type)(F.struct(values, *others))


def apply_text_udf(
    compute: Callable[[bytes], object], returns: str, column: str = "text"
) -> Column:
    """Apply ``compute`` to the bytes of each text."""
    return apply_batch_udf(
        lambda texts: [compute(text) for text in texts.to_pylist()],
        returns,
        encode_utf8(column),
    )


def _get_value_lengths(values: pa.Array) -> np.ndarray:
    is_list = pa.types.is_list(values.type)
    return (values.value_lengths() if is_list else pc.binary_length(values)).to_numpy()
