"""Batch and streaming readers for the input tables. Schemas are declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from bistrolake.sources import files
from bistrolake.sources.schemas import INPUT_TABLES, to_ddl

# Cap the micro-batch size so a large backlog commits incrementally and a failure loses little work.
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read the same table as `read_input` as a streaming file source."""
    # The file source accepts a folder or a glob but not a single file; the braces make this a glob.
    pattern = f"{files.escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
