"""Tests for SCD Type 2 history. A multi-day batch merge must match merging one day at a time."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, rows
from tillhouse.gold.prices import PriceLookup
from tillhouse.gold.products import repair_history
from tillhouse.operators import history
from tillhouse.schemas import PRODUCT_DIM

OPEN_END_DATE = "2099-12-31"
STATE_SCHEMA = "key string, price int, eff_start_date date"
VERSIONS = f"{STATE_SCHEMA}, eff_end_date date"


def day(number: int) -> str:
    return str(date(2024, 1, 1) + timedelta(number))


def merge(target_df, updates_df):
    return history.add_versions(
        target_df, history.new_versions(target_df, updates_df, "key"), "key"
    )


@pytest.fixture(scope="module")
def damaged() -> list[tuple]:
    """Generate a history with duplicates, overlaps, gaps and any number of open versions per key."""
    rng = Random(3)
    date_ranges = [sorted(day(rng.randrange(10)) for _ in range(2)) for _ in range(60)]
    return [
        (
            rng.choice("abcdefghijkl"),
            rng.randrange(1, 4),
            start,
            rng.choice([end, end, OPEN_END_DATE]),
        )
        for start, end in date_ranges
    ]


def test_batch_merge_matches_sequential_daily_merges(damaged):
    rng = Random(4)
    updates = [
        (key, rng.randrange(1, 4), day(n))
        for n in range(10, 18)
        for key in "abcdefgxy"
        if rng.random() < 0.6
    ]
    expected = set(damaged)
    for key, price, start in updates:
        open_versions = {
            version
            for version in expected
            if version[0] == key and version[3] == OPEN_END_DATE
        }
        if price not in [version[1] for version in open_versions]:
            closed_versions = {(*version[:3], start) for version in open_versions}
            expected = (
                expected - open_versions
                | closed_versions
                | {(key, price, start, OPEN_END_DATE)}
            )
    assert rows(
        merge(make_df(VERSIONS, *damaged), make_df(STATE_SCHEMA, *updates))
    ) == sorted(expected)


def test_added_column_is_null_in_old_versions_and_creates_new_version():
    target_df = make_df(
        VERSIONS, ("a", 1, day(0), OPEN_END_DATE), ("b", 1, day(0), OPEN_END_DATE)
    )
    updates_df = make_df(
        "supplier string, eff_start_date date, price int, key string",
        ("acme", day(1), 1, "a"),
    )
    assert rows(merge(target_df, updates_df)) == [
        ("a", 1, None, day(0), day(1)),
        ("a", 1, "acme", day(1), OPEN_END_DATE),
        ("b", 1, None, day(0), OPEN_END_DATE),
    ]


def test_same_day_update_replaces_current_version_or_reopens_previous():
    versions = [
        version
        for key in "ab"
        for version in [(key, 1, day(0), day(1)), (key, 2, day(1), OPEN_END_DATE)]
    ]
    updates_df = make_df(STATE_SCHEMA, ("a", 3, day(1)), ("b", 1, day(1)))
    restated_df = history.restate_versions(
        make_df(VERSIONS, *versions), updates_df, "key"
    )
    assert rows(restated_df) == [
        ("a", 1, day(0), day(1)),
        ("a", 3, day(1), OPEN_END_DATE),
        ("b", 1, day(0), OPEN_END_DATE),
    ]


def test_periods_map_each_covered_date_to_its_effective_version(damaged):
    periods_df = history.resolve_effective_periods(
        make_df(VERSIONS, *damaged), "key", "price"
    )
    actual = rows(
        periods_df.select("key", "from_day", "to_day", "eff_start_date", "price")
    )
    for key in "abcdefghijkl":
        for as_of_date in map(day, range(-1, 12)):
            candidates = [
                (start, price)
                for k, price, start, end in damaged
                if k == key and start <= as_of_date < end
            ]
            expected = sorted(
                candidates, key=lambda version: (version[0], -version[1])
            )[-1:]
            assert [
                period[3:]
                for period in actual
                if period[0] == key and period[1] <= as_of_date < period[2]
            ] == expected


@pytest.mark.parametrize("changes", [3, 200], ids=["short history", "daily prices"])
def test_lookup_returns_one_price_per_date_regardless_of_history_length(changes):
    daily_versions = [
        ("a", "TIN", str(n + 1), day(n), day(n + 1) if n < changes else OPEN_END_DATE)
        for n in range(changes + 1)
    ]
    price_lookup = PriceLookup(
        make_df(PRODUCT_DIM, *daily_versions, ("b", "MUG", "7", day(0), day(500)))
    )
    day_offsets = [-1, 0, 2, 30, 31, 199, 200, 499, 500]
    lookup_keys_df = make_df(
        "stockcode string, day date",
        ("a", None),
        *[(code, day(n)) for code in "ab" for n in day_offsets],
    )
    expected = (
        [None, None]
        + [f"{min(n, changes) + 1}.000" for n in day_offsets[1:]]
        + [None, *["7.000"] * 7, None]
    )
    assert [
        row[-1]
        for row in rows(price_lookup.priced_on(lookup_keys_df, col("day"), "left"))
    ] == expected


def test_long_or_far_future_history_adds_no_rows_for_other_stock_codes():
    daily_versions = [("a", "TIN", str(n + 1), day(n), day(n + 1)) for n in range(200)]
    versions_df = make_df(
        PRODUCT_DIM,
        *daily_versions,
        ("a", "TIN", "1", "2090-01-01", OPEN_END_DATE),
        ("b", "MUG", "7", day(0), OPEN_END_DATE),
    )
    lookup_keys_df = make_df("stockcode string, day date", *[("b", day(3))] * 50)
    assert rows(PriceLookup(versions_df).quotes(lookup_keys_df, col("day"))) == [
        ("b", day(3), day(0), "7.000")
    ]


def test_rollback_reverts_merge_and_is_idempotent():
    target_df = make_df(
        VERSIONS, ("a", 1, day(0), day(2)), ("a", 2, day(2), OPEN_END_DATE)
    )
    merged_df = merge(
        target_df,
        make_df(STATE_SCHEMA, ("a", 3, day(5)), ("a", 4, day(6)), ("new", 1, day(5))),
    )
    rolled_back_df = history.roll_back(merged_df, "key", date.fromisoformat(day(4)))
    assert rows(rolled_back_df) == rows(target_df)
    assert rows(
        history.roll_back(target_df, "key", date.fromisoformat(day(4)))
    ) == rows(target_df)


def test_history_repair_passes_audit_and_is_idempotent(damaged):
    corrupt_df = make_df(
        PRODUCT_DIM,
        *[(key, "TIN", str(price), start, end) for key, price, start, end in damaged],
    )
    repaired_df = repair_history(corrupt_df)
    audit_rows = history.audit_history(repaired_df, "stockcode").collect()
    assert {row.stockcode for row in audit_rows if row.sound} == {
        version[0] for version in damaged if OPEN_END_DATE in version
    }
    assert not any(
        row.repeated_rows or row.overlapping_versions or row.gap_days
        for row in audit_rows
    )
    assert rows(repair_history(repaired_df)) == rows(repaired_df)
