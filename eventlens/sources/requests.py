"""Date-range requests recorded by the dashboard and the explorer."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.schema import RANGE_REQUEST_SCHEMA


def read_range_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scan the request log with its fixed schema."""
    return spark.read.schema(RANGE_REQUEST_SCHEMA).parquet(path)
