"""Manually maintained CSV lookup tables (seeds)."""

import csv
import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from bistrolake.sources import files
from bistrolake.sources.schemas import CITY_ALIASES, KNOWN_CITIES, Fields, to_ddl

ALIAS_FILE = "city_aliases.csv"
KNOWN_CITY_FILE = "known_cities.csv"
MAX_SEED_ROWS = 1_000_000

# RFC 4180 with a header. Surrounding whitespace is preserved because lookups use exact matching.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_seed(df: DataFrame, path: str) -> None:
    """Export a lookup as a single CSV file for manual editing. Fail if the path already exists."""
    if files.exists(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists.")
    files.write_text(
        df.sparkSession, path, ",".join(df.columns) + "\n" + _to_csv_text(df, "\n")
    )


def append_to_seed(df: DataFrame, path: str) -> None:
    """Append rows to a CSV file, or write them to a new file if `path` is a folder."""
    spark = df.sparkSession
    if files.is_folder(spark, path):
        write_seed(df, f"{path}/added-{uuid.uuid4().hex}.csv")
        return
    text = files.read_text(spark, path) or ",".join(df.columns)
    newline = "\r\n" if text.partition("\n")[0].endswith("\r") else "\n"
    if lines := _to_csv_text(df, newline):
        files.write_text(
            spark, path, text + ("" if text.endswith("\n") else newline) + lines
        )


def _to_csv_text(df: DataFrame, newline: str) -> str:
    rows = df.limit(MAX_SEED_ROWS + 1).collect()
    buffer = io.StringIO()
    if len(rows) > MAX_SEED_ROWS:
        raise ValueError(
            f"Over {MAX_SEED_ROWS} rows cannot be kept by hand; use an input table."
        )
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator=newline).writerows(rows)
    return buffer.getvalue()


def load_seed(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read a lookup of string columns. Empty fields become null and all-null rows are dropped."""
    df = (
        spark.read.schema(to_ddl(fields))
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )
    return df.select([nullif(name, lit("")).alias(name) for name in fields]).dropna(
        how="all"
    )


def write_lookups(aliases: DataFrame, known_cities: DataFrame, csv_dir: str) -> None:
    """Export both city lookups in the layout that `load_lookups` reads."""
    write_seed(aliases, f"{csv_dir}/{ALIAS_FILE}")
    write_seed(known_cities, f"{csv_dir}/{KNOWN_CITY_FILE}")


def load_lookups(spark: SparkSession, csv_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the city aliases and known cities from `csv_dir`."""
    return (
        load_seed(spark, f"{csv_dir}/{ALIAS_FILE}", CITY_ALIASES),
        load_seed(spark, f"{csv_dir}/{KNOWN_CITY_FILE}", KNOWN_CITIES),
    )
