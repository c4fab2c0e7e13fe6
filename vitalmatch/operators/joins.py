"""Null-safe, skew-tolerant many-to-one joins.

These replace window functions partitioned by a key: a window shuffles all rows of a key to one
task, whereas an aggregate is combined map-side and adaptive query execution (AQE) splits a skewed
join.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bitmap size in 64-bit words. A million keys give a false positive rate of 3%.
_BITMAP_WORDS = 2**19


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add to each row the other columns of the summary row with its key."""
    # A null-safe join also never shares a shuffle with an aggregate on the same key, which
    # would prevent AQE from splitting its skewed partitions.
    key_aliases = {name: f"_summary_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns (null-safe semi join)."""
    return join_summary(rows, keys, keys.columns, "left_semi")


def bitmap_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join like :func:`with_keys`, but drop most unmatched rows before the shuffle.

    Each key sets one bit in a bitmap of bounded size, which is broadcast. ``keys`` is read twice,
    and its column types must match those of ``rows``.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_index = F.pmod(key_hash, 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_marks")
    )
    is_bit_set = (word_index == F.col("_word")) & (F.getbit("_marks", bit_index) == 1)
    return with_keys(rows.join(F.broadcast(bitmap), is_bit_set, "left_semi"), keys)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys`` on all its columns (null-safe anti join)."""
    return join_summary(rows, keys, keys.columns, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
