"""Read Parquet tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from botwatch.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, using its schema from `TABLE_SCHEMAS` if declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")
