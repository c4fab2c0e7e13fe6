"""Register a directory of Parquet files as a table in the session catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def replace_catalog_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register ``path`` as the external table ``name``, replacing any existing table or view."""
    catalog, sql_args = spark.catalog, {"name": name}
    catalog.dropTempView(name)
    if catalog.tableExists(name):
        if _differs_only_in_location(spark, name, schema):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION {path}", sql_args, path=path
            )
            catalog.refreshTable(name)
            return
        object_type = "VIEW" if catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} IDENTIFIER(:name)", sql_args)
    catalog.createTable(name, path, "parquet", schema)


def _differs_only_in_location(
    spark: SparkSession, name: str, schema: StructType
) -> bool:
    """Check for an external, unpartitioned, unbucketed Parquet table with a matching schema."""
    rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    metadata = {row.col_name: row.data_type for row in rows}
    return (
        metadata.get("Type") == "EXTERNAL"
        and metadata.get("Provider", "").lower() == "parquet"
        and not metadata.keys() & {"# Partition Information", "Num Buckets"}
        and spark.table(name).schema.simpleString() == schema.simpleString()
    )
