"""An exact, skew-aware many-to-many join within blocks of any size.

The caller may supply match keys: secondary hash keys of which every wanted pair shares at least
one. Only rows that share a match key are then paired. One pass over the blocking key columns counts
the rows in each block and determines the join strategy:

* If all blocks are small, each side is shuffled once, and that shuffle serves both deduplication
  and the join.
* In a crowded block (too many comparisons per row), the match keys are added to the join key, so
  rows with no match key in common are never compared.
* Blocks that are still too large for one task are split into tiles and spread over the cluster.
* Given a pair filter, dense blocks bypass the join. Their rows are shuffled once, into tiles, and
  the filter processes each tile in bulk. String columns are packed and small tiles are grouped
  into buckets, because transferring either costs more than comparing it.

The large-block table is materialized before the join, so Spark broadcasts it only if it is small.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalmatch.functions.packing import pack_columns, string_column_names, unpack_batch
from vitalmatch.session import run_concurrently
from vitalmatch.sources.scratch import materialize

# The left side's match keys and the corresponding right-side keys. A null key never matches.
SecondaryKeys = tuple[Sequence[Column], Sequence[Column]]
NO_SECONDARY_KEYS: SecondaryKeys = ((), ())
# Takes the left and right rows of several tiles and yields the selected pairs as aligned batches.
# Input rows are sorted by ``TILE_COLUMN``, and only rows with the same tile ID may be paired.
PairFilter = Callable[
    [pa.RecordBatch, pa.RecordBatch], Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]
]
TILE_COLUMN = "_tile"

_SECONDARY_JOIN_KEY = ["_slot", "_clue"]
_TILE_KEY = ["_left_strip", "_right_strip"]
_TILES_PER_PARTITION = 8
# A pair filter accepts this many times as many comparisons per row as a join does, because it does
# not replicate rows per match key.
_PAIR_FILTER_SCALE = 10
_PAIRS_PER_BATCH = 10_000
_ROWS_PER_GROUP = 10_000
# A pair filter's per-block setup costs about as much as rereading this many rows.
_ROWS_PER_SETUP = 500
_MAX_BROADCAST_BLOCKS = 200_000


@dataclass(frozen=True)
class BlockLimits:
    """Thresholds that select the join strategy. None of them affects the result.

    Attributes:
        partners: Comparisons per row above which a block is crowded. Near this value, comparing
            directly costs as much as shuffling every row once per match key.
        rows: Number of rows from one block that a single task may always receive.
        tile: Minimum tile size, in rows per side. Tiles grow with the workload, so rows are
            replicated only as much as needed to keep all partitions busy.
        dense: Comparisons per row above which a block goes to the pair filter, if there is one.
    """

    partners: int = 2_000
    rows: int = 100_000
    tile: int = 1_000
    dense: int = 50

    def is_dense(self) -> Column:
        """Return whether a block is best compared in bulk by a pair filter."""
        return (
            _block_pair_count() > self.dense * _block_row_count()
        ) & self.fits_sieve()

    def fits_sieve(self) -> Column:
        """Return whether a block has pairs, and few enough for a pair filter to check them all."""
        return (_block_pair_count() > 0) & (
            _block_pair_count()
            <= _PAIR_FILTER_SCALE * self.partners * _block_row_count()
        )

    def is_crowded(self) -> Column:
        """Return whether a block exceeds the limit on comparisons per row."""
        return _block_pair_count() > self.partners * _block_row_count()

    def exceeds_task(self) -> Column:
        """Return whether a block has too many pairs or rows for one task."""
        return (_block_pair_count() > self.tile**2) | (_block_row_count() > self.rows)


@dataclass(frozen=True)
class JoinSide:
    """One input of the join.

    Attributes:
        rows: Input rows, possibly with duplicates. No column name may occur on the other side.
        block: The blocking key expressions. A row with a null in any of them never matches.
        collapse: Deduplicates or aggregates the rows before they are paired. It must preserve any
            extra columns it is given, because they include the blocking key.
        derive: If ``collapse`` only deduplicates and adds row-wise columns, the function that adds
            them. This allows rows for a pair filter to be packed before the shuffle.
    """

    rows: DataFrame
    block: Sequence[Column]
    collapse: Callable[[DataFrame], DataFrame] = lambda df: df.distinct()
    derive: Callable[[DataFrame], DataFrame] | None = None

    @property
    def key(self) -> list[str]:
        """Names of the blocking key columns."""
        return [f"_block{index}" for index in range(len(self.block))]

    def keyed(self) -> DataFrame:
        """Add the blocking key columns and drop rows where any of them is null."""
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in self.key)
        return self.rows.withColumns(dict(zip(self.key, self.block))).filter(
            is_complete
        )


def count_blocks(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row counts ``n_left`` and ``n_right`` for every block on either side."""
    tagged = left.select(*key, F.lit(True).alias("is_left")).unionByName(
        right.select(*key, F.lit(False).alias("is_left"))
    )
    return tagged.groupBy(*key).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )


def block_join(
    left: JoinSide,
    right: JoinSide,
    match_keys: SecondaryKeys = NO_SECONDARY_KEYS,
    limits: BlockLimits = BlockLimits(),
    pair_filter: PairFilter | None = None,
) -> DataFrame:
    """Join collapsed rows that share a block and a match key, returning each pair once.

    Filter or aggregate the result before materializing it: Spark then evaluates pairs as the join
    emits them, and discarded pairs are never shuffled. For dense blocks, the result instead holds
    the pairs selected by ``pair_filter``, which requires both sides to count duplicate rows once.
    If few other blocks remain, the filter handles them too, to avoid rereading both sides.
    """
    key, sides = left.key, (left, right)
    counts = count_blocks(left.keyed(), right.keyed(), key)
    if pair_filter is None:
        return _join_sides(
            left, right, match_keys, limits, _LargeBlocks.among(counts, limits)
        )
    is_dense = limits.is_dense()
    is_large = limits.is_crowded() | limits.exceeds_task()
    sizes = materialize(counts.filter((_block_pair_count() > 0) | is_large))
    predicates = (
        _block_pair_count() > 0,
        limits.fits_sieve(),
        is_dense,
        is_large & ~is_dense,
    )
    totals = sizes.select(*map(F.count_if, predicates), F.sum(_block_row_count()))
    n_paired, n_filterable, n_dense, n_large, n_rows = totals.first()
    if (
        n_dense
        and n_filterable == n_paired
        and (n_paired - n_dense) * _ROWS_PER_SETUP <= n_rows
    ):
        return _filter_block_pairs(
            left,
            right,
            _broadcast_if_small(sizes.filter(_block_pair_count() > 0), n_paired),
            limits,
            pair_filter,
        )
    large_blocks = (
        _LargeBlocks.among(sizes.filter(~is_dense), limits) if n_large else None
    )
    if not n_dense:
        return _join_sides(left, right, match_keys, limits, large_blocks)
    dense_blocks = _broadcast_if_small(sizes.filter(is_dense), n_dense)
    remaining = (
        replace(side, rows=side.keyed().join(dense_blocks, key, "left_anti"))
        for side in sides
    )
    joined = _join_sides(*remaining, match_keys, limits, large_blocks)
    return joined.unionByName(
        _filter_block_pairs(left, right, dense_blocks, limits, pair_filter)
    )


def _broadcast_if_small(sizes: DataFrame, n_blocks: int) -> DataFrame:
    return F.broadcast(sizes) if n_blocks <= _MAX_BROADCAST_BLOCKS else sizes


def _filter_block_pairs(
    left: JoinSide,
    right: JoinSide,
    sizes: DataFrame,
    limits: BlockLimits,
    pair_filter: PairFilter,
) -> DataFrame:
    """Apply the pair filter to the blocks in ``sizes``, one bucket of tiles at a time."""
    key, spark, blocks = (
        left.key,
        sizes.sparkSession,
        _LargeBlocks.measure(sizes, limits),
    )
    # A tile must fit in memory, so raise the strip limit to accommodate the largest block side.
    blocks = replace(
        blocks, max_strips=max(blocks.max_strips, blocks.longest // limits.rows + 1)
    )
    tile_key = [*key, *_TILE_KEY]
    sides = {"_left": left, "_right": right}
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shuffled = F.sum(
        _block_row_count() + 2 * _block_pair_count() / blocks.tile
    ).alias("n_dealt")
    totals = sizes.select(
        n_shuffled, *(F.max(f"n{side_name}").alias(side_name) for side_name in sides)
    ).first()
    n_buckets = max(
        _TILES_PER_PARTITION * n_partitions, math.ceil(totals.n_dealt / _ROWS_PER_GROUP)
    )
    schemas = {
        side_name: side.collapse(side.keyed()).drop(*key).schema
        for side_name, side in sides.items()
    }
    column_names = {side_name: schema.names for side_name, schema in schemas.items()}
    string_columns = {
        side_name: string_column_names(schema) for side_name, schema in schemas.items()
    }

    def partition_side(side_name: str, other_name: str) -> DataFrame:
        side = sides[side_name]
        record = F.struct(*pack_columns(schemas[side_name])).alias(side_name)

        def select_block_rows(selected_blocks: DataFrame) -> DataFrame:
            df = side.keyed().join(selected_blocks, key, "left_semi")
            if side.derive is None:
                return df
            return add_codegen_barrier(side.derive(df).select(*key, record), "records")

        is_oversized = F.col(f"n{side_name}") > limits.rows
        df = select_block_rows(sizes.filter(~is_oversized))
        if totals[side_name] > limits.rows:
            # All duplicates of a row hash to the same tile, so deduplicate oversized blocks first.
            df = df.union(select_block_rows(sizes.filter(is_oversized)).distinct())
        bucket = F.pmod(F.xxhash64(*tile_key), F.lit(n_buckets))
        df = blocks.tiled(df, key, side_name, other_name).withColumn("_lot", bucket)
        df = df.repartition(n_partitions, "_lot")
        return (
            df if side.derive else side.collapse(df).select("_lot", *tile_key, record)
        )

    def unpack_side(table: pa.Table, side_name: str) -> pa.RecordBatch:
        table = table.select([TILE_COLUMN, side_name]).drop_null()
        flat = pa.Table.from_struct_array(table[side_name]).append_column(
            TILE_COLUMN, table[TILE_COLUMN]
        )
        distinct = (
            flat.group_by(flat.column_names, use_threads=False)
            .aggregate([])
            .sort_by(TILE_COLUMN)
        )
        columns = [column.combine_chunks() for column in distinct.columns]
        return unpack_batch(
            pa.record_batch(columns, distinct.column_names), string_columns[side_name]
        )

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if any(table[side_name].null_count == len(table) for side_name in column_names):
            return
        tile_ids = np.zeros(len(table), np.int64)
        for name in tile_key:
            codes = pc.index_in(table[name], table[name].unique()).to_numpy()
            tile_ids = np.unique(tile_ids * len(table) + codes, return_inverse=True)[1]
        table = table.append_column(TILE_COLUMN, pa.array(tile_ids))
        for side_batches in pair_filter(
            *(unpack_side(table, side_name) for side_name in column_names)
        ):
            pairs = {
                name: batch[name]
                for batch, side_name in zip(side_batches, column_names)
                for name in column_names[side_name]
            }
            yield from pa.table(pairs).to_batches(_PAIRS_PER_BATCH)

    combined = partition_side("_left", "_right").unionByName(
        partition_side("_right", "_left"), allowMissingColumns=True
    )
    schema = StructType([*schemas["_left"], *schemas["_right"]]).toNullable()
    return add_codegen_barrier(
        combined.groupBy("_lot").applyInArrow(filter_bucket, schema), "pairs"
    )


def _join_sides(
    left: JoinSide,
    right: JoinSide,
    match_keys: SecondaryKeys,
    limits: BlockLimits,
    large_blocks: "_LargeBlocks | None",
) -> DataFrame:
    key, left_df, right_df = left.key, left.keyed(), right.keyed()
    if large_blocks is None:
        left_df = left_df.repartition(*key)
        right_df = right_df.repartition(*key)
    sides = _pack_sides(
        left.collapse(left_df), right.collapse(right_df), key, match_keys
    )
    if large_blocks is None or not large_blocks.any_crowded:
        # Duplicates may inflate the tile count, but only a block's small side is replicated.
        return _join_packed_sides(*sides, key, large_blocks)

    sides = _materialize_sides(*sides)
    if match_keys[0]:
        crowded_flags = large_blocks.sizes.select(
            *key, limits.is_crowded().alias("_crowded")
        )
        sides = [
            _explode_match_keys(df.join(crowded_flags, key, "left")) for df in sides
        ]
        key = [*key, *_SECONDARY_JOIN_KEY]
    return _join_packed_sides(*sides, key, _LargeBlocks.find(*sides, key, limits))


def find_oversized_blocks(
    counts: DataFrame, limits: BlockLimits = BlockLimits()
) -> DataFrame | None:
    """Return the keys of blocks too large to join in one task, or None if there are none."""
    large_blocks = _LargeBlocks.among(counts, limits)
    if large_blocks is None:
        return None
    needs_split = limits.is_crowded() | (
        F.greatest("n_left", "n_right") > large_blocks.tile
    )
    return large_blocks.sizes.filter(needs_split).drop("n_left", "n_right")


def join_unsplit_blocks(
    left: DataFrame, right: DataFrame, key: list[str], match_keys: SecondaryKeys
) -> DataFrame:
    """Join collapsed rows in blocks that need no splitting, keeping any partitioning by ``key``."""
    return _join_packed_sides(*_pack_sides(left, right, key, match_keys), key, None)


def join_on_match_keys(
    left: DataFrame,
    right: DataFrame,
    match_keys: SecondaryKeys,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Join rows that share a match key, without a blocking key, returning each pair once."""
    sides = _materialize_sides(*_pack_sides(left, right, [], match_keys))
    right = _explode_shared_match_keys(
        sides[1], "_right", _explode_all_match_keys(sides[0])
    )
    left = _explode_shared_match_keys(sides[0], "_left", right)
    return _join_packed_sides(
        left,
        right,
        _SECONDARY_JOIN_KEY,
        _LargeBlocks.find(left, right, _SECONDARY_JOIN_KEY, limits),
    )


def _explode_all_match_keys(df: DataFrame) -> DataFrame:
    return _explode_match_keys(df.withColumn("_crowded", F.lit(True)))


def _explode_shared_match_keys(
    df: DataFrame, side_name: str, other_df: DataFrame
) -> DataFrame:
    """Emit each row once per match key that also occurs in ``other_df``.

    The lookup identifies rows by hash to avoid replicating whole rows. A hash collision only adds
    copies that match nothing.
    """
    row_hash = F.hash(side_name).alias("_name")
    encoded_key = (F.shiftleft(F.col("_slot").cast("long"), 32) + F.col("_clue")).alias(
        "_code"
    )
    row_keys = _explode_all_match_keys(df).select(row_hash, "_slot", encoded_key)
    shared_keys = row_keys.join(
        other_df.select(encoded_key).hint("merge"), "_code", "left_semi"
    )
    slots = materialize(
        shared_keys.groupBy("_name").agg(F.collect_set("_slot").alias("_slots"))
    )
    exploded = _explode_all_match_keys(df.select("*", row_hash).join(slots, "_name"))
    return materialize(
        exploded.filter("array_contains(_slots, _slot)").drop("_name", "_slots")
    )


@dataclass(frozen=True)
class _LargeBlocks:
    """Blocks too large for a single task, and the tiling parameters used to split them."""

    sizes: DataFrame
    any_crowded: bool
    tile: int
    max_strips: int
    longest: int

    @classmethod
    def find(
        cls, left: DataFrame, right: DataFrame, key: list[str], limits: BlockLimits
    ) -> "_LargeBlocks | None":
        """Count rows per block and return the large blocks, or None if each fits in one task."""
        return cls.among(count_blocks(left, right, key), limits)

    @classmethod
    def among(cls, counts: DataFrame, limits: BlockLimits) -> "_LargeBlocks | None":
        """Like :meth:`find`, but with precomputed block counts."""
        sizes = materialize(counts.filter(limits.is_crowded() | limits.exceeds_task()))
        if sizes.isEmpty():
            return None
        blocks = cls.measure(sizes, limits)
        return blocks if blocks.any_crowded or blocks.longest > blocks.tile else None

    @classmethod
    def measure(cls, sizes: DataFrame, limits: BlockLimits) -> "_LargeBlocks":
        """Compute the tiling parameters from the given block sizes."""
        any_crowded, n_pairs, max_side_rows = sizes.select(
            F.bool_or(limits.is_crowded()),
            F.sum(_block_pair_count()),
            F.max(F.greatest("n_left", "n_right")),
        ).first()
        n_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tiles = _TILES_PER_PARTITION * n_partitions
        tile_size = min(
            max(limits.tile, math.ceil(math.sqrt(n_pairs / n_tiles))), limits.rows
        )
        return cls(sizes, any_crowded, tile_size, n_tiles, max_side_rows)

    def tiled(
        self, df: DataFrame, key: list[str], side_name: str, other_name: str
    ) -> DataFrame:
        """Salt each row into one strip of its side and replicate it across the other side's strips.

        Each pair then falls in exactly one tile. A block with an empty side produces no tiles.
        """
        n_strips, n_other_strips = (
            F.least(
                F.ceil(F.nvl(f"n{side}", F.lit(1)) / self.tile), F.lit(self.max_strips)
            )
            for side in (side_name, other_name)
        )
        salt = F.when(
            n_strips > 1, F.pmod(F.xxhash64(*df.columns), n_strips)
        ).otherwise(0)
        replicas = F.posexplode_outer(
            F.array_repeat(salt.cast("int"), n_other_strips.cast("int"))
        )
        return (
            df.join(self.sizes, key, "left")
            .select(
                *df.columns, replicas.alias(f"{other_name}_strip", f"{side_name}_strip")
            )
            .dropna(subset=_TILE_KEY)
        )


def _block_row_count() -> Column:
    return F.col("n_left") + F.col("n_right")


def _block_pair_count() -> Column:
    return F.col("n_left").cast("double") * F.col("n_right")


def _materialize_sides(*sides: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        sides[0].sparkSession, *(partial(materialize, df) for df in sides)
    )


def _pack_sides(
    left: DataFrame, right: DataFrame, key: list[str], match_keys: SecondaryKeys
) -> list[DataFrame]:
    """Project each side to its join key, a struct of the other columns, and its match keys."""
    return [
        df.select(
            *key,
            F.struct([name for name in df.columns if name not in key]).alias(side_name),
            *(
                match_key.alias(f"{side_name}_clue{slot}")
                for slot, match_key in enumerate(side_keys)
            ),
        )
        for df, side_name, side_keys in zip(
            (left, right), ("_left", "_right"), match_keys
        )
    ]


def _match_key_columns(df: DataFrame) -> list[str]:
    return [
        name for name in df.columns if name.startswith(("_left_clue", "_right_clue"))
    ]


def _explode_match_keys(df: DataFrame) -> DataFrame:
    """Emit each ``_crowded`` row once per non-null match key, and every other row once."""
    key_array = F.when(F.col("_crowded"), F.array(_match_key_columns(df))).otherwise(
        F.lit([0])
    )
    exploded = df.select("*", F.posexplode_outer(key_array).alias(*_SECONDARY_JOIN_KEY))
    return exploded.drop("_crowded").dropna(subset=_SECONDARY_JOIN_KEY)


def _join_packed_sides(
    left: DataFrame, right: DataFrame, key: list[str], large_blocks: _LargeBlocks | None
) -> DataFrame:
    """Join packed sides, keep the pairs that share a match key and unpack them.

    The join's inner loop runs several times faster if its generated code is short. It therefore
    copies only two structs, and a codegen barrier separates it from downstream operators.
    """
    if large_blocks:
        left = large_blocks.tiled(left, key, "_left", "_right")
        right = large_blocks.tiled(right, key, "_right", "_left")
        key = [*key, *_TILE_KEY]
    # Both sides grow with the data, so force a sort-merge join to avoid an estimate-based broadcast.
    pairs = left.join(right.hint("merge"), key)
    if match_keys := list(zip(_match_key_columns(left), _match_key_columns(right))):
        cases = " ".join(
            f"WHEN {a} = {b} THEN {slot}" for slot, (a, b) in enumerate(match_keys)
        )
        # Exploded rows join once per shared match key. Keeping only the first avoids a distinct.
        pairs = pairs.filter(f"CASE {cases} END >= {'_slot' if '_slot' in key else 0}")
    return add_codegen_barrier(pairs.select("_left", "_right"), "pairs").select(
        "_left.*", "_right.*"
    )


def add_codegen_barrier(df: DataFrame, name: str) -> DataFrame:
    """Observe a row count metric so that Spark generates separate code for downstream operators."""
    return df.observe(f"{name}_{uuid4().hex}", F.count("*"))
