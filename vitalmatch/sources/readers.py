"""Read source tables and validate them against their schemas."""

from collections.abc import Iterable, Mapping
from functools import partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NullType, StructField, StructType

from vitalmatch.session import run_concurrently
from vitalmatch.sources.csv_files import read_csv
from vitalmatch.sources.layouts import (
    DEATH_TABLES,
    SCHEMAS,
    SchemaError,
    require_columns,
)

# A directory containing ``<table>.parquet`` for each table, or a mapping of table name to path.
Sources = str | PathLike | Mapping[str, str]


def source_path(sources: Sources, table: str) -> str:
    """Return the path of a source table."""
    if not isinstance(sources, Mapping):
        return f"{str(sources).rstrip('/')}/{table}.parquet"
    if table not in sources:
        raise ValueError(f"no path is given for the source table {table}")
    return str(sources[table])


def read_source(spark: SparkSession, sources: Sources, table: str) -> DataFrame:
    """Read a source table with its declared schema: CSV for ``.csv`` paths, otherwise Parquet."""
    path = source_path(sources, table)
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[table])
    return conform_to_schema(spark.read.parquet(path), SCHEMAS[table], path)


def read_death_tables(spark: SparkSession, sources: Sources) -> dict[str, DataFrame]:
    """Read the raw death tables for all three schema versions, keyed by table name."""
    readers = (partial(read_source, spark, sources, table) for table in DEATH_TABLES)
    return dict(zip(DEATH_TABLES, run_concurrently(spark, *readers)))


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the schema's columns, raising if any is missing or has an incompatible type.

    Numeric types are rejected for string columns, because SSNs and zip codes stored as numbers
    have already lost their leading zeros.
    """
    if df.schema == schema:
        return df
    require_columns(df.columns, schema, source)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        [
            _cast_to_declared_type(field, actual_types[field.name], source)
            for field in schema
        ]
    )


def _cast_to_declared_type(
    field: StructField, actual_type: DataType, source: str
) -> Column | str:
    if actual_type == field.dataType:
        return field.name
    both_integers = isinstance(actual_type, IntegralType) and isinstance(
        field.dataType, IntegralType
    )
    if both_integers or isinstance(actual_type, NullType):
        return F.col(field.name).try_cast(field.dataType).alias(field.name)
    raise SchemaError(
        f"{source} holds {field.name} as {actual_type.simpleString()}, "
        f"not as {field.dataType.simpleString()}"
    )


def fingerprint_sources(
    spark: SparkSession, sources: Sources, tables: Iterable[str]
) -> str:
    """Return a hash of the path, size and modification time of every file in the given tables.

    The hash changes whenever a file is added, removed or rewritten. No file content is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([source_path(sources, table) for table in tables])
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.select(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]
