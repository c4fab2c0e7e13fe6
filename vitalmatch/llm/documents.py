"""Helpers for selecting texts from an input DataFrame and joining results back to it.

Between these two steps, operators use their own column names and key each document by its id and
a hash of its text. Ids may therefore be null or duplicated: rows with the same id and hash are
treated as one document and all receive the same result.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

DOCUMENT_KEY = ("id", "version")


def text_of(text_col: str) -> Column:
    """Cast the text column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, any ``extra_cols`` and a non-null ``text`` column."""
    return docs.select(
        *_key(id_col, text_col), *extra_cols, text_of(text_col).alias("text")
    )


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must be unique on ``DOCUMENT_KEY``."""
    key_col = _unused_name(docs, "key")
    result_col = _unused_name(docs, "result")
    packed = results.select(
        F.struct(*DOCUMENT_KEY).alias(key_col),
        F.struct(*results.drop(*DOCUMENT_KEY).columns).alias(result_col),
    )
    keyed = docs.withColumn(key_col, F.struct(*_key(id_col, text_col)))
    # Force a sort-merge join: results grow with the corpus but compress well, so their file size
    # could wrongly trigger a broadcast.
    return _flatten_struct(
        keyed.join(packed.hint("merge"), key_col, "left").drop(key_col), result_col
    )


def select_unique_documents(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Deduplicate ``docs`` on ``DOCUMENT_KEY`` and keep the rows whose key appears in ``keys``."""
    key_col = _unused_name(docs, "key")
    deduplicated = docs.withColumn(
        key_col, F.struct(*_key(id_col, text_col))
    ).dropDuplicates([key_col])
    return deduplicated.join(
        keys.select(F.struct(*DOCUMENT_KEY).alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = _unused_name(df, "result")
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def elementwise_arrow_udf(
    function: Callable[[Any], Any], ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to each value in a batch."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    return apply


def _key(id_col: str, text_col: str) -> tuple[Column, Column]:
    return F.col(id_col).alias("id"), F.hash(text_of(text_col)).alias("version")


def _unused_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
