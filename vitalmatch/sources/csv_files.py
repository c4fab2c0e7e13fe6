"""Lossless reading and writing of CSV files with headers, for use in spreadsheets.

Null is written as an empty field and an empty string as ``""``. Whitespace, quotes and line breaks
are preserved.
"""

from collections import defaultdict
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from vitalmatch.sources.filesystem import Location
from vitalmatch.sources.layouts import require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame of any size to a new directory, one file with a header per partition."""
    df.write.options(**_CSV_OPTIONS).csv(output_dir)


def export_csv_file(df: DataFrame, path: str) -> None:
    """Write a small DataFrame to a single CSV file, overwriting any previous export."""
    target = Location(df.sparkSession, path)
    staging = target.hidden_sibling()
    try:
        write_csv(df.repartition(1), str(staging))
        (part_file,) = (name for name in staging.names() if name.startswith("part-"))
        # A local file's checksum would be moved with it and cause reads to fail after an edit.
        (staging / f".{part_file}.crc").remove()
        (staging / part_file).move_to(target, replace=True)
    finally:
        staging.remove()


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read the schema's columns by name from a CSV file with a header, or a directory of them.

    Columns may appear in any order, and extra columns are ignored. Missing columns, inconsistent
    headers across files and values that do not match their declared type raise an error.
    """
    options = {**_CSV_OPTIONS, "multiLine": True}
    header = spark.read.options(**options).csv(path).columns
    require_columns(header, schema, str(path))
    declared_types = {field.name.lower(): field.dataType for field in schema}
    read_schema = StructType(
        [
            StructField(name, declared_types.get(name.lower(), StringType()))
            for name in header
        ]
    )
    # Spark reads "" as null unless nullValue is another string; unquoted empty fields stay null.
    options |= {"nullValue": uuid4().hex, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.options(**options).schema(read_schema).csv(path).select(schema.names)
    )


def read_edited_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_csv`, but column order may differ between the files in a directory."""
    location = Location(spark, path)
    files_by_header = defaultdict(list)
    if location.is_file():
        return read_csv(spark, path, schema)
    for file in (location / name for name in location.names() if name[0] not in "._"):
        files_by_header[file.first_line()].append(str(file))
    if not files_by_header:
        raise FileNotFoundError(f"there is no file at {path}")
    dfs = (read_csv(spark, files, schema) for files in files_by_header.values())
    return reduce(DataFrame.unionByName, dfs)
