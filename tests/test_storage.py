"""Tests for table storage: round trips and read consistency after incomplete writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from bistrolake.sources import files, keyed_table, seeds
from bistrolake.sources.keyed_table import KeyedTable
from bistrolake.sources.readers import read_input
from bistrolake.sources.schemas import CITY_ALIASES
from bistrolake.sources.scratch import new_scratch_path, get_shared_folder
from bistrolake.sources.warehouse import Warehouse
from tests.builders import snapshot, write_tables
from tests.support import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "a table"), {"key": "string", "n": "int"}, ["key"]
    )


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, n int").coalesce(1)


def with_failing_column(df):
    return df.withColumn("n", raise_error("stopped").cast("int"))


def test_upsert_replaces_all_rows_of_a_key_and_survives_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SHARE", 1.0)
    table.upsert(
        pairs(
            spark, ("kept", 1), ("changed", 1), ("changed", 2), ("gone", 1), (None, 1)
        )
    )
    delete_keys = pairs(spark, ("changed", 0), ("gone", 0), ("back", 0))
    table.upsert(
        pairs(spark, ("changed", 3), ("changed", 3), (None, 2)), remove=delete_keys
    )
    for _ in range(2):
        table.upsert(pairs(spark, ("back", 4)))
    expected = [("kept", 1), ("changed", 3), ("changed", 3), (None, 2), ("back", 4)]
    assert_rows(table.read(), expected)
    table.compact()
    assert_rows(table.read(), expected)


def test_small_upserts_keep_base_files_until_compaction_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGES", 2)
    table.overwrite(
        spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS n")
    )
    base_files = set(table.read().inputFiles())
    for n in range(2):
        table.upsert(pairs(spark, ("7", n)))
        assert base_files < set(table.read().inputFiles())
    table.upsert(pairs(spark, ("8", 8)))
    assert not base_files & set(table.read().inputFiles())
    assert_rows(table.read().filter("key IN ('7', '8')"), [("7", 1), ("8", 8)])


def test_failed_writes_preserve_existing_rows(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(pairs(spark, ("old", 1)))
    for write in (table.overwrite, table.upsert):
        with pytest.raises(Exception, match="stopped"):
            write(with_failing_column(pairs(spark, ("old", 2))))
        assert_rows(table.read(), [("old", 1)])
    table.overwrite(pairs(spark, ("new", 1)))
    assert_rows(table.read(), [("new", 1)])


def test_raw_table_rejects_entire_load_with_one_null_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_listings=[*map(snapshot, ("old", "new", None))]
    )
    df = read_input(spark, data_dir, "raw_listings")
    df = df.selectExpr("*", "1L AS run_id", "0L AS fetch_order")
    raw = Warehouse.open(spark).raw
    raw.import_history(df.filter("id = 'old'"))
    with pytest.raises(Exception, match="must have an id"):
        raw.append(df.filter("id IS DISTINCT FROM 'old'"))
    assert_rows(raw.read().select("id"), [("old",)])
    raw.append(df.filter("id = 'new'"))
    assert_rows(raw.read().select("id", "run_id"), [("old", None), ("new", 1)])


def test_history_import_adds_no_duplicates_when_file_moves_or_grows(spark, tmp_path):
    raw = Warehouse.open(spark).raw
    rows = [snapshot("first"), snapshot("second")]
    for folder, n_rows in (("old place", 1), ("new place", 1), ("grown", 2)):
        data_dir = write_tables(tmp_path / folder, raw_listings=rows[:n_rows])
        (file,) = Path(data_dir, "raw_listings.parquet").iterdir()
        file.rename(file.with_name("history.parquet"))
        raw.import_history(read_input(spark, data_dir, "raw_listings"))
        assert raw.read().count() == n_rows


def test_loads_and_appends_to_hand_written_csv(spark, tmp_path):
    lines = [
        "raw_city,canonical_city",
        'W Marlow,"Marlow, ""West"""',
        " padded ,",
        ",",
        "",
    ]
    (tmp_path / "aliases.csv").write_bytes("\r\n".join(lines).encode())
    aliases = seeds.load_seed(spark, str(tmp_path / "aliases.csv"), CITY_ALIASES)
    expected = [("W Marlow", 'Marlow, "West"'), (" padded ", None)]
    assert_rows(aliases, expected)
    seeds.append_to_seed(aliases, str(tmp_path / "aliases.csv"))
    assert_rows(
        seeds.load_seed(spark, str(tmp_path / "aliases.csv"), CITY_ALIASES),
        expected * 2,
    )


def test_write_text_overwrites_file_on_non_local_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri())
    for text in ("first", "zweiter Text, länger", ""):
        files.write_text(spark, "viewfs://remote/data/a b/note", text)
        assert files.read_text(spark, "viewfs://remote/data/a b/note") == text


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "table")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
