"""Test the per-row processing overhead of the hourly revenue stream."""

from tests.support import deliver, rows, watching_plans
from tillhouse.schemas import ORDER_FEED
from tillhouse.streaming.dashboards import hourly_revenue_table, track_hourly_revenue


def test_stream_uses_no_state_operators_or_regexp_replace(stocked):
    plans = []
    for hour, late_line in {
        10: "2,11111,3, 01/31/2024 23:59 ,2",
        11: "3,11111,4,1/31/2024 23:00,1",
    }.items():
        deliver(
            stocked,
            ORDER_FEED,
            f"2024-02-01 {hour}:00",
            "1,11111,1,2/1/2024 9:05,1",
            late_line,
        )
        with watching_plans(plans.append):
            stream = track_hourly_revenue(stocked).trigger(availableNow=True).start()
            stream.awaitTermination()
        assert stream.lastProgress.stateOperators == []
    assert plans and not any("regexp_replace" in plan for plan in plans)
    assert rows(hourly_revenue_table(stocked).read()) == [
        ("2024-01-31 23:00:00", "France", 2, 7, "14.000"),
        ("2024-02-01 09:00:00", "France", 1, 1, "2.000"),
    ]
