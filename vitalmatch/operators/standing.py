"""Persist one side of the linkage so that successive batches can be joined to it cheaply.

The stored rows are cleaned, deduplicated and bucketed by blocking key, alongside each block's size.
Each batch is shuffled to match those buckets, so the stored rows need no shuffle. Only blocks too
large for one task, such as that of a default SSN, are split and shuffled as in a full run.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.columns import DEATH_SIDE_COLUMNS, PATIENT_SIDE_COLUMNS
from vitalmatch.functions.scoring import SCORE_THRESHOLD
from vitalmatch.operators.block_join import (
    BlockLimits,
    block_join,
    find_oversized_blocks,
    join_unsplit_blocks,
)
from vitalmatch.operators.clues import clues_for
from vitalmatch.operators.pairing import (
    filter_candidate_pairs,
    death_side,
    patient_side,
)
from vitalmatch.operators.rules import any_linkage_rule
from vitalmatch.session import run_concurrently
from vitalmatch.sources.filesystem import Location

_BLOCK_KEY_COLUMN = "_block0"
_SIDES = {
    "patients": (patient_side, PATIENT_SIDE_COLUMNS),
    "deaths": (death_side, DEATH_SIDE_COLUMNS),
}


@dataclass(frozen=True)
class StandingSide:
    """A persisted side of the linkage.

    Attributes:
        kind: Which side this is, either ``"patients"`` or ``"deaths"``.
        bucketed: The rows of all blocks that fit in one task.
        oversized: The rows of the remaining blocks, spread over many files.
        sizes: The row ``count`` of each block.
        limits: Size limits for a single task.
    """

    kind: str
    bucketed: DataFrame
    oversized: DataFrame
    sizes: DataFrame
    limits: BlockLimits

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read this side."""
        return self.sizes.sparkSession

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        base_dir: str,
        kind: str,
        fingerprint: str,
        load_cleaned: Callable[[], DataFrame],
        limits: BlockLimits = BlockLimits(),
    ) -> "StandingSide":
        """Open the side stored for ``fingerprint``, building it from ``load_cleaned`` if missing."""
        manifest_file = Location(spark, base_dir) / f"{kind}-{fingerprint}.json"
        if not manifest_file.exists():
            path = f"{base_dir}/{kind}-{uuid4().hex[:12]}"
            manifest_file.write_bytes(
                json.dumps(
                    _write_side_tables(load_cleaned(), kind, path, limits)
                ).encode()
            )
        manifest = json.loads(manifest_file.read_bytes())
        path = manifest["place"]
        schema_ddl = manifest["layout"]
        return cls(
            kind,
            _read_bucketed_table(
                spark, f"{path}/bucketed", schema_ddl, manifest["n_buckets"]
            ),
            spark.read.schema(schema_ddl).parquet(f"{path}/oversized"),
            spark.read.schema(f"{_BLOCK_KEY_COLUMN} string, count long").parquet(
                f"{path}/sizes"
            ),
            BlockLimits(**manifest["limits"]),
        )

    def pair_up(
        self, batch_df: DataFrame, cut: int = SCORE_THRESHOLD, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Join a cleaned batch from the other side and return the distinct pairs meeting the cutoff.

        Score columns are not added. ``keep`` lists extra columns of ``batch_df`` to pass through.
        """
        rule = any_linkage_rule()
        is_left = self.kind == "patients"
        build_side, columns = _SIDES["deaths" if is_left else "patients"]
        batch = build_side(batch_df.select(*columns, *keep), rule)
        match_keys = clues_for(cut, rule.ssn)

        def order_sides(stored, incoming) -> tuple:
            return (stored, incoming) if is_left else (incoming, stored)

        counts = self.sizes.join(
            batch.keyed().groupBy(_BLOCK_KEY_COLUMN).count(), _BLOCK_KEY_COLUMN
        )
        split_blocks = find_oversized_blocks(
            counts.toDF(_BLOCK_KEY_COLUMN, "n_left", "n_right"), self.limits
        )
        unsplit = (
            batch.keyed()
            if split_blocks is None
            else batch.keyed().join(split_blocks, _BLOCK_KEY_COLUMN, "left_anti")
        )
        pairs = join_unsplit_blocks(
            *order_sides(self.bucketed, batch.collapse(unsplit)),
            [_BLOCK_KEY_COLUMN],
            match_keys,
        )
        if split_blocks is not None:
            stored, incoming = (
                replace(
                    batch,
                    rows=rows.join(split_blocks, _BLOCK_KEY_COLUMN, "left_semi"),
                    block=[F.col(_BLOCK_KEY_COLUMN)],
                )
                for rows in (self.bucketed.unionByName(self.oversized), batch.keyed())
            )
            stored = replace(stored, collapse=lambda rows: rows)
            pairs = pairs.unionByName(
                block_join(*order_sides(stored, incoming), match_keys, self.limits)
            )
        return filter_candidate_pairs(pairs, rule, cut)


def _write_side_tables(
    cleaned: DataFrame, kind: str, path: str, limits: BlockLimits
) -> dict:
    """Write a side's three tables and return the manifest needed to read them."""
    spark, (build_side, columns) = cleaned.sparkSession, _SIDES[kind]
    side = build_side(cleaned.select(*columns), any_linkage_rule())
    side.keyed().groupBy(_BLOCK_KEY_COLUMN).count().write.parquet(f"{path}/sizes")
    oversized_blocks = spark.read.parquet(f"{path}/sizes").filter(
        F.col("count") > limits.rows
    )
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    regular_rows = (
        side.keyed()
        .join(oversized_blocks, _BLOCK_KEY_COLUMN, "left_anti")
        .repartition(n_buckets, _BLOCK_KEY_COLUMN)
    )
    oversized_rows = side.collapse(
        side.keyed().join(oversized_blocks, _BLOCK_KEY_COLUMN, "left_semi")
    )

    def write_buckets() -> None:
        table_name = _temp_table_name()
        writer = side.collapse(regular_rows).write.bucketBy(
            n_buckets, _BLOCK_KEY_COLUMN
        )
        writer.saveAsTable(
            table_name, "parquet", path=f"{Location(spark, path)}/bucketed"
        )
        spark.sql(f"DROP TABLE {table_name}")

    run_concurrently(
        spark, write_buckets, lambda: oversized_rows.write.parquet(f"{path}/oversized")
    )
    schema_ddl = oversized_rows.schema.toNullable().toDDL()
    return {
        "place": path,
        "layout": schema_ddl,
        "n_buckets": n_buckets,
        "limits": asdict(limits),
    }


def _read_bucketed_table(
    spark: SparkSession, path: str, schema_ddl: str, n_buckets: int
) -> DataFrame:
    table_name = _temp_table_name()
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY ({_BLOCK_KEY_COLUMN}) INTO {n_buckets} BUCKETS LOCATION {{path}}",
        path=str(Location(spark, path)),
    )
    rows = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return rows


def _temp_table_name() -> str:
    """Generate a unique name for a temporary external table.

    Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
    """
    return f"vitalmatch_buckets_{uuid4().hex}"
