"""Sinks for temporary views, Parquet tables and atomically committed folders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bistrolake.sources import files
from bistrolake.sources.schemas import Fields, to_ddl

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FOLDER = "_notes"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def commit_folder(
    df: DataFrame, folder: str, notes: Mapping[str, DataFrame | str] | None = None
) -> None:
    """Write a folder and then its commit marker, overwriting output from any failed attempt.

    `notes` holds metadata (DataFrames or text) committed with the data but excluded from its reads.
    """
    df.write.mode("overwrite").parquet(folder)
    for name, value in (notes or {}).items():
        if isinstance(value, str):
            files.write_text(
                df.sparkSession, f"{folder}/{_METADATA_FOLDER}/{name}", value
            )
        else:
            value.write.parquet(f"{folder}/{_METADATA_FOLDER}/{name}")
    files.write_text(df.sparkSession, f"{folder}/{_COMMIT_MARKER}")


def find_commit_metadata(
    spark: SparkSession, base_path: str, name: str
) -> dict[str, str]:
    """Map folder name to the path of metadata entry `name`, for committed folders that have it."""
    paths = files.glob_paths(spark, base_path, f"*/{_METADATA_FOLDER}/{name}")
    committed = set(list_committed_folders(spark, base_path)) if paths else set()
    by_folder = {
        path.removesuffix(f"/{_METADATA_FOLDER}/{name}"): path for path in paths
    }
    return {
        folder.rpartition("/")[2]: by_folder[folder]
        for folder in by_folder.keys() & committed
    }


def list_committed_folders(spark: SparkSession, base_path: str) -> list[str]:
    """List the folders directly under `base_path` that were committed by `commit_folder`."""
    markers = files.glob_paths(spark, base_path, f"*/{_COMMIT_MARKER}")
    return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


def read_committed(spark: SparkSession, base_path: str, fields: Fields) -> DataFrame:
    """Read all committed folders under `base_path`, treating `name=value` folders as partitions."""
    folders = list_committed_folders(spark, base_path)
    reader = spark.read.schema(to_ddl(fields))
    if folders:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*folders).selectExpr(*fields)
