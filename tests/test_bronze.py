"""Tests for bronze ingestion of landing files and country documents. The malformed lines are synthetic."""

import pytest

from tests.extracts import EDGE_CASE_DOCUMENTS, COUNTRY_REFERENCE_ROWS
from tests.support import make_df, rows, settings
from tillhouse.bronze import jobs
from tillhouse.bronze.countries import build_country_reference
from tillhouse.bronze.landing import (
    parse_date_from_file_name,
    read_landing_lines,
    detect_schema_drift,
)
from tillhouse.schemas import COUNTRY_DOCS, CUSTOMER_FEED, LANDING_LINES
from tillhouse.sources.feed_folder import FeedFolder


def make_landing_lines(file_name: str, *lines: str):
    return make_df(
        LANDING_LINES,
        *[
            (file_name, line_no, "customer", line)
            for line_no, line in enumerate(lines, start=1)
        ]
    )


def test_saved_country_api_response_is_loaded_into_table(warehouse):
    assert rows(jobs.load_countries(warehouse).read()) == sorted(COUNTRY_REFERENCE_ROWS)


def test_invalid_country_documents_are_skipped():
    actual = rows(
        build_country_reference(make_df(COUNTRY_DOCS, *zip(EDGE_CASE_DOCUMENTS)))
    )
    assert actual == [(" Quoted ", "Qé", "Asia"), ("Spain", "AAA", "Zealandia")]


def test_ingestion_uses_per_file_headers_and_is_idempotent(warehouse):
    first_batch_df = make_landing_lines(
        "a.csv",
        " COUNTRY ,note,customerid",
        '"Côte, d""A",x,1',
        "",
        '"Spain,x,2',
        "Spain,3",
    )
    jobs.ingest_lines(warehouse, first_batch_df)
    jobs.ingest_lines(
        warehouse,
        first_batch_df.unionByName(make_landing_lines("b.csv", "customerid", "4")),
    )
    ingested_df = (
        jobs.ingested_table(warehouse, "customer")
        .read()
        .select("file_name", "customerid", "country")
    )
    assert rows(ingested_df) == [("a.csv", "1", 'Côte, d"A'), ("b.csv", "4", None)]
    malformed_df = (
        jobs.malformed_table(warehouse)
        .read()
        .select("file_name", "line_no", "line_text")
    )
    assert rows(malformed_df) == [("a.csv", 4, '"Spain,x,2'), ("a.csv", 5, "Spain,3")]


def test_retry_delivers_dated_files_exactly_once_and_rejects_undated_files(
    warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    lines_df = make_landing_lines(
        "customer/2024-07-01/a.csv", "country,customerid", "Spain,1", "Spain"
    )
    for file_name in ("customer/2024-02-30/b.csv", "customer/2024-7-1/c.csv", "d.csv"):
        lines_df = lines_df.union(make_landing_lines(file_name, "customerid", "2"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeedFolder, "release", raise_interrupted)
        jobs.deliver_lines(warehouse, lines_df, parse_date_from_file_name())
    assert jobs.deliver_lines(warehouse, lines_df, parse_date_from_file_name()) == {
        "malformed_lines": 1,
        "files_set_aside": 3,
    }
    assert rows(warehouse.bronze(CUSTOMER_FEED).read()) == [
        ("1", "Spain", "2024-07-01")
    ]


@pytest.mark.parametrize(
    ("header", "finding"),
    [
        ('"CustomerID", country,,country', ("", "", False)),
        ("country,vat,customerid,Age", ("", "age,vat", True)),
        ("", ("country,customerid", "", False)),
    ],
)
def test_schema_drift_reports_missing_extra_and_reordered_columns(header, finding):
    assert rows(
        detect_schema_drift(make_landing_lines("a.csv", header, "1,France", ""))
    ) == [("a.csv", "customer", *finding, 1)]


def test_line_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path):
    files = {
        "customer/monday/a.csv": ["customerid", "", *map(str, range(900, 0, -1))],
        "orders/b.csv": ["x", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (name, n, name.split("/")[0], line)
        for name in files
        for n, line in enumerate(files[name], start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert rows(read_landing_lines(spark, str(tmp_path))) == expected
