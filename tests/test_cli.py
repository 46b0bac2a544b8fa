"""End-to-end CLI tests, from raw CSV files to reports."""

from pathlib import Path

import pytest

from tests.support import make_df, rows
from tillhouse.cli import main
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED

FILES = {
    CUSTOMER_FEED: "CustomerID,Country\n1,EIRE\n2,France\n",
    PRODUCT_FEED: 'StockCode,Description,UnitPrice\n11111,"TIN, SMALL",2.5\nx22222,MUG,1\n',
    ORDER_FEED: "InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID\n7,11111,3,1/2/2024 8:26,1\n8,x22222,1,,2\n",
}


def test_run_loads_unpartitioned_files_and_results_are_queryable(
    warehouse, tmp_path, capsys
):
    for feed, text in FILES.items():
        Path(warehouse.bronze(feed).path).mkdir()
        Path(warehouse.bronze(feed).path, "today.csv").write_text(text)
    main(
        [
            "run",
            str(tmp_path),
            "--delivered",
            "2024-01-02",
            "--strict-products",
            "--results",
            f"{tmp_path}/out",
        ]
    )
    assert "|Ireland|7.5|7.5|100.0|" in capsys.readouterr().out.replace(" ", "")
    assert len(list(tmp_path.glob("out/*/*.csv"))) == 4

    main(
        [
            "sql",
            str(tmp_path),
            "SELECT description, quantity FROM order_fact JOIN product_dim USING (stockcode)",
        ]
    )
    assert "|TIN, SMALL |3 " in capsys.readouterr().out

    main(["query", "price_band_sales", str(tmp_path)])
    assert "|Avgvalueproduct|2.5|3|3|" in capsys.readouterr().out.replace(" ", "")


def test_ingested_file_with_reordered_columns_loads_into_gold(warehouse, tmp_path):
    (tmp_path / "landing/customer").mkdir(parents=True)
    # The unclosed quote is deliberately malformed test data.
    (tmp_path / "landing/customer/a.csv").write_text(
        'Country,VAT,CustomerID\nUSA,x,1\n"Spain,x,2\n'
    )
    main(["ingest", str(tmp_path), f"{tmp_path}/landing", "--deliver-as", "2024-07-01"])
    main(
        [
            "run",
            str(tmp_path),
            "--job",
            "customer_gold_load",
            "--job",
            "customer_silver_load",
        ]
    )
    customers_df = (
        warehouse.customer_dim()
        .read()
        .select("customerid", "country", "record_insert_date")
    )
    assert rows(customers_df) == [("1", "United States", "2024-07-01")]


def test_import_casts_columns_and_does_not_overwrite_existing_table(
    warehouse, tmp_path
):
    schema = "UnitPrice string, Supplier string, StockCode string, Description string, eff_start_date date, "
    legacy_df = make_df(
        schema + "eff_end_date date",
        ("2.55", "acme", "11111", "TIN", "2023-01-01", "2099-12-31"),
    )
    legacy_df.write.parquet(f"{tmp_path}/older")
    command = ["import", str(tmp_path), "product_dim", f"{tmp_path}/older"]
    main(command)
    assert rows(warehouse.product_dim().read()) == [
        ("11111", "TIN", "2.550", "2023-01-01", "2099-12-31", "acme")
    ]
    with pytest.raises(FileExistsError):
        main(command)


def test_listed_query_output_can_be_saved(spark, odd_extract, tmp_path, capsys):
    main(["list"])
    assert "\ncustomers_per_country: Count the customers" in capsys.readouterr().out
    main(
        [
            "query",
            "customers_per_country",
            odd_extract,
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/counts").columns == [
        "country",
        "count_of_customers",
    ]
