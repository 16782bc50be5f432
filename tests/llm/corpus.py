"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "a",
    "  two  spaces\tand a tab \n",
    "no break wide\x1cseparator\x85next",
    "Café ́ΟΔΟΣ İstanbul ﬁn",
    "漢字とかな 🙂🙂 \U0010fffd\x00",
    "it's 1234 #1 <s> </s> <|endoftext|> <0x41>",
    " " * 45 + "x" + "=" * 70,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "salt",
    "place",
    "digest",
    "node",
    "draw",
    "doc_order",
    "weight",
    "odd.name",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", length("text").cast("long")
    )
    return docs.coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `names` as literal columns, each set to its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *names])
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting unique column names and unchanged `CONFLICTING_COLUMNS`."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row.get(name, name) == name for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def random_words(
    rng: random.Random, n: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate `n` random words of 2 to 7 characters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        return connection.sql(sql).to_arrow_table()
