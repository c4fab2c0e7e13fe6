"""Summaries with a fixed set of rows, regardless of which values occur in the data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_values(values: Iterable) -> Column:
    """Return a column that explodes each row into one row per literal value."""
    return F.explode(F.lit(list(values)))


def aggregate_summary_rows(
    rows: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per spec in a single pass. A spec maps column names to global aggregates."""
    structs = [
        F.struct([agg_expr.alias(name) for name, agg_expr in spec.items()])
        for spec in row_specs
    ]
    return rows.select(F.array(structs).alias("lines")).select(F.inline("lines"))


def fill_missing_keys(
    summary: DataFrame, key_values: Mapping[str, Iterable]
) -> DataFrame:
    """Return one row per combination of key values, with nulls where the summary has no row."""
    keys = summary.sparkSession.range(1, numPartitions=1)
    for name, values in key_values.items():
        keys = keys.withColumn(name, explode_values(values))
    return keys.select(*key_values).join(summary, list(key_values), "left")
