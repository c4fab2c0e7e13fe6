"""Pack many short string columns into one, which is much cheaper for Spark to transfer.

The encoding is lossless: nulls, empty strings and the separator itself all round-trip.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PACKED_COLUMN = "_texts"
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_NULL_MARKER = _ESCAPE
_ESCAPES = ((_ESCAPE, f"{_ESCAPE}e"), (_SEPARATOR, f"{_ESCAPE}s"))


def string_column_names(schema: StructType) -> list[str]:
    """Return the names of the string columns to pack."""
    return [field.name for field in schema if field.dataType == StringType()]


def pack_columns(schema: StructType) -> list[Column]:
    """One column for all texts of a layout, followed by its other columns."""
    names = string_column_names(schema)
    concat_args = [f"'{_SEPARATOR}'"]
    for name in names:
        expr = f"`{name}`"
        for raw, escaped in _ESCAPES:
            expr = f"replace({expr}, '{raw}', '{escaped}')"
        concat_args.append(f"coalesce({expr}, '{_NULL_MARKER}')")
    other_columns = (F.col(name) for name in schema.names if name not in names)
    return [
        F.expr(f"concat_ws({', '.join(concat_args)})").alias(_PACKED_COLUMN),
        *other_columns,
    ]


def unpack_batch(batch: pa.RecordBatch, names: Sequence[str]) -> pa.RecordBatch:
    """Split an Arrow batch's packed column back into the string columns ``names``, within a task."""
    values = pc.split_pattern(batch[_PACKED_COLUMN], _SEPARATOR).flatten()
    values = pc.if_else(pc.equal(values, _NULL_MARKER), None, values)
    for raw, escaped in reversed(_ESCAPES):
        if pc.any(pc.match_substring(batch[_PACKED_COLUMN], escaped)).as_py():
            values = pc.replace_substring(values, escaped, raw)
    string_columns = [
        values.take(np.arange(i, len(values), len(names))) for i in range(len(names))
    ]
    passthrough = batch.drop_columns(_PACKED_COLUMN)
    return pa.record_batch(
        [*string_columns, *passthrough.columns], [*names, *passthrough.column_names]
    )
