"""Tests for CSV files, published tables and scratch storage. The corrupt files are synthetic test data."""

import gzip
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.support import deliver, make_df, rows, settings
from tillhouse.schemas import CUSTOMER_FEED
from tillhouse.sources import scratch
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.files import list_child_names
from tillhouse.sources.published import (
    ALL_MONTHS,
    BASE_VERSION,
    MAX_SMALL_FOLDERS,
    PublishedTable,
)

SALES_SCHEMA = "id int, time timestamp_ntz"
SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        "\ta",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\\",
        '\\"',
        "#a",
        "é😀",
        "\ufeffa",
        "a\0b",
        "\0",
    ]
    values += ["a\nb", "a\r\nb", "a\r", "\n", "a\u2028b"]
    input_df = make_df(
        "first string, second string",
        *[(first, second) for first in values for second in values],
    )
    write_csv(input_df, str(tmp_path / "texts"))
    assert rows(read_csv(spark, str(tmp_path / "texts"), input_df.schema)) == rows(
        input_df
    )


def test_bronze_delivery_date_comes_from_folder_or_last_column(warehouse):
    deliver(warehouse, CUSTOMER_FEED, "2024-01-01", "007,France", '8,""')
    warehouse.bronze(CUSTOMER_FEED).land(
        make_df(CUSTOMER_FEED.schema, ("9", " Spain", "2024-01-02"))
    )
    expected = [
        ("007", "France", "2024-01-01"),
        ("8", None, "2024-01-01"),
        ("9", " Spain", "2024-01-02"),
    ]
    assert rows(warehouse.bronze(CUSTOMER_FEED).read()) == expected


def test_held_rows_are_not_visible_until_released(warehouse):
    bronze = warehouse.bronze(CUSTOMER_FEED)
    held_dir = bronze.hold(make_df(CUSTOMER_FEED.schema, ("1", "Spain", "2024-01-02")))
    assert rows(bronze.read()) == []
    bronze.release(held_dir)
    assert rows(bronze.read()) == [("1", "Spain", "2024-01-02")]


def test_undated_crlf_files_use_default_delivery_date(warehouse):
    bronze = replace(warehouse, delivered="2024-05-06").bronze(CUSTOMER_FEED)
    Path(bronze.path).mkdir()
    Path(bronze.path, "customers.csv").write_bytes(
        b"CustomerID,Country\r\n1,France\r\n"
    )
    assert rows(bronze.read()) == [("1", "France", "2024-05-06")]


def test_large_bronze_file_is_split_across_partitions(spark, warehouse):
    deliver(
        warehouse, CUSTOMER_FEED, "2024-01-01", *[f"{i},France" for i in range(1000)]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        partition_counts = (
            warehouse.bronze(CUSTOMER_FEED)
            .read()
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_counts) > 4
    assert sum(count for _, count in partition_counts) == 1000


def test_columns_are_resolved_from_each_file_header(warehouse):
    reordered_file = deliver(warehouse, CUSTOMER_FEED, "2024-01-01", name="moved")
    reordered_file.write_text(
        '\ufeff COUNTRY ,"a,b",CustomerID\nFrance,x,1\n', encoding="utf-8"
    )
    reordered_file.with_name("short.csv.gz").write_bytes(
        gzip.compress(b"customerid\n2\n")
    )
    reordered_file.with_name("empty.csv").touch()
    deliver(warehouse, CUSTOMER_FEED, "2024-01-01", "3,Spain")
    bronze_df = warehouse.bronze(CUSTOMER_FEED).read()
    assert rows(bronze_df.drop("delivery_date")) == [
        ("1", "France"),
        ("2", None),
        ("3", "Spain"),
    ]


def test_read_raises_when_delivery_date_is_missing(warehouse):
    Path(warehouse.bronze(CUSTOMER_FEED).path).mkdir()
    Path(warehouse.bronze(CUSTOMER_FEED).path, "a.csv").write_text(
        "customerid,country\n1,France\n"
    )
    with pytest.raises(ValueError, match="when it was delivered"):
        warehouse.bronze(CUSTOMER_FEED).read()


def test_listing_preserves_special_characters_and_skips_hidden_files(spark, tmp_path):
    assert list_child_names(spark, str(tmp_path)) == []
    for name in ("a,b", "{c} d", "~=1%3A", "_marker", ".hidden"):
        (tmp_path / name).touch()
    assert list_child_names(spark, str(tmp_path)) == ["a,b", "{c} d", "~=1%3A"]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: PublishedTable(
        spark, str(tmp_path / "sales"), SALES_SCHEMA, **options
    )


def test_missing_table_reads_as_empty_unless_required(open_table):
    assert open_table().read().dtypes == [("id", "int"), ("time", "timestamp_ntz")]
    assert rows(open_table().read()) == []
    with pytest.raises(FileNotFoundError):
        open_table().read_required()


def test_table_can_be_overwritten_from_its_own_data(open_table):
    table = open_table()
    table.replace(make_df(SALES_SCHEMA, (1, None)))
    table.replace(table.read().withColumn("id", col("id") + 1))
    table.append(make_df(SALES_SCHEMA, (3, None)))
    assert rows(open_table().read()) == [(2, None), (3, None)]
    assert rows(open_table().read_version(1)) == [(1, None)]


def test_failed_write_or_audit_leaves_table_unchanged(open_table):
    def failing_audit(name, df):
        raise ValueError(f"{name} would have {df.count()} rows")

    open_table().replace(make_df(SALES_SCHEMA, (1, None)))
    with pytest.raises(SPARK_EXCEPTIONS):
        open_table().replace(
            open_table().read().withColumn("id", raise_error("no").cast("int"))
        )
    with pytest.raises(ValueError, match="sales would have 2 rows"):
        open_table(audit=failing_audit).append(make_df(SALES_SCHEMA, (2, None)))
    assert rows(open_table().read()) == [(1, None)]


def test_second_concurrent_writer_fails(open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(make_df(SALES_SCHEMA, (1, None)))
    with pytest.raises(FileExistsError):
        second_writer.append(make_df(SALES_SCHEMA, (2, None)))
    assert rows(open_table().read()) == [(1, None)]


def test_read_raises_on_corrupt_or_missing_data_files(open_table, tmp_path):
    open_table().replace(make_df(SALES_SCHEMA, (1, None)))
    for file in tmp_path.glob("sales/data/*/*.parquet"):
        file.write_text("not Parquet")
    with pytest.raises(SPARK_EXCEPTIONS):
        open_table().read().collect()
    open_table().adopt([str(tmp_path / "lost")], SALES_SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_table().read()


def test_unmanaged_files_are_not_treated_as_missing_table(open_table, tmp_path):
    make_df(SALES_SCHEMA, (1, None)).write.parquet(str(tmp_path / "sales"))
    with pytest.raises(ValueError, match="holds files but no table"):
        open_table()


def test_month_partitions_are_read_and_rewritten_independently(open_table):
    table = open_table(month_of="time")
    table.replace(
        make_df(
            SALES_SCHEMA, (1, "2024-01-31 23:59"), (2, "2024-02-01 00:00"), (3, None)
        )
    )
    original_folders = table.folders
    table.rewrite(["2024-02"], lambda df: df.withColumn("id", lit(9)))
    assert [
        month
        for month in original_folders
        if table.folders[month] != original_folders[month]
    ] == ["2024-02"]
    assert rows(table.read_from_last_month()) == [(9, "2024-02-01 00:00:00")]
    assert all("month=2024-01" in file for file in table.read(["2024-01"]).inputFiles())
    assert [row[0] for row in rows(table.read())] == [1, 3, 9]


def test_compacts_only_partitions_with_many_small_writes(open_table, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.published.MAX_SMALL_FOLDERS", 3)
    table = open_table(month_of="time")
    folder_counts = []
    table.append(make_df(SALES_SCHEMA, (9, "2023-12-01 00:00")))
    december_folders = table.folders["2023-12"]
    for i in range(3):
        table.append(make_df(SALES_SCHEMA, (i, "2024-01-01 00:00")))
        folder_counts.append(len(table.folders["2024-01"]))
    assert (folder_counts, table.folders["2023-12"]) == ([1, 2, 1], december_folders)
    assert [row[0] for row in rows(table.read())] == [0, 1, 2, 9]


def test_compaction_bounds_folder_count_and_skips_large_folders(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.published.SMALL_FOLDER_BYTES", 20_000)
    table = open_table()
    table.append(spark.range(100, 50_000))
    (large_folder,) = table.folders[ALL_MONTHS]
    for i in range(100):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert (
        large_folder in table.folders[ALL_MONTHS]
        and len(table.folders[ALL_MONTHS]) <= MAX_SMALL_FOLDERS
    )
    assert rows(table.read()) == list(zip(range(50_000)))


def test_single_file_rewrite_retains_other_files_and_their_folder(spark, open_table):
    table = open_table()
    table.replace(spark.range(4, numPartitions=2))
    first_file, second_file = (
        file for (file,) in rows(table.read_with_file().select("file").distinct())
    )
    table.rewrite_files([first_file], lambda df: df.filter("id = 0"), None, added=-1)
    assert (rows(table.read()), open_table().count()) == ([(0,), (2,), (3,)], 3)
    assert (3, second_file) in rows(table.read_with_file())
    assert table.superseded_folders(versions_kept=1) == []


def test_only_folders_unreferenced_by_retained_versions_are_superseded(open_table):
    table = open_table(month_of="time")
    table.replace(
        make_df(SALES_SCHEMA, (1, "2024-01-01 00:00"), (2, "2024-02-01 00:00"))
    )
    february_v1_folders = table.folders["2024-02"]
    table.rewrite(["2024-02"], lambda df: df)
    february_v2_folders = table.folders["2024-02"]
    assert table.superseded_folders(versions_kept=2) == []
    assert table.superseded_folders(versions_kept=1) == february_v1_folders
    table.rewrite(["2024-02"], lambda df: df, {BASE_VERSION: 1})
    assert table.superseded_folders(versions_kept=1) == february_v2_folders


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.staged(spark, make_df(SALES_SCHEMA, (1, None))) as staged_df:
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
