"""Staff hours and clashing shifts, on rows made up for the test and against reference SQL."""

from __future__ import annotations

import datetime as _dt

import pytest

from tests.oracle import assert_same, duck
from wareflow.plans import staffing

HOUR = 3600


@pytest.mark.parametrize("run,sql", [(staffing.run_staffing_by_hour, staffing.STAFFING_BY_HOUR_SQL), (staffing.run_rota_conflicts, staffing.ROTA_CONFLICTS_SQL)])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_against_reference_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(run(spark, tables_dir), duck(tables_dir, sql))


def _at(day: int, hour: int, minute: int = 0) -> _dt.datetime:
    return _dt.datetime(2024, 1, day, hour, minute)


@pytest.fixture
def shifts(spark):
    rows = [("noon", int(10.5 * HOUR), 12 * HOUR), ("late", 18 * HOUR, 2 * HOUR), ("early", HOUR, 5 * HOUR), ("none", HOUR, HOUR), ("open", HOUR, None), ("dawn", 5 * HOUR, 6 * HOUR)]
    return spark.createDataFrame(rows, "shift_id string, start_time int, end_time int")


def test_hours_are_cut_at_the_clock_and_past_midnight(spark, shifts):
    rota = [(_at(1, 9, 30), "noon"), (_at(1, 0), "noon"), (_at(31, 0), "late"), (_at(1, 0), "none"), (_at(1, 0), "open"), (None, "noon"), (_at(1, 0), "unknown")]
    lines = [("o1", _at(1, 11, 59)), ("o1", _at(1, 12)), ("o1", _at(1, 12)), ("o2", _at(1, 12, 30)), (None, _at(1, 15)), ("o3", None)]
    found = staffing.staffing_by_hour(
        spark.createDataFrame(rota, "date timestamp_ntz, shift_id string"), shifts, spark.createDataFrame(lines, "order_id string, created_at timestamp_ntz")
    )
    rows = {r.hour_start: (r.staff_hours, r.orders, r.orders_per_staff_hour) for r in found.collect()}
    late = {_at(31, h): (1.0, 0, 0.0) for h in range(18, 24)} | {_dt.datetime(2024, 2, 1, h): (1.0, 0, 0.0) for h in (0, 1)}
    assert rows == late | {_at(1, 10): (1.0, 0, 0.0), _at(1, 11): (2.0, 1, 0.5), _at(1, 12): (0.0, 2, None), _at(1, 15): (0.0, 0, None)}


def test_conflicts_share_time_and_are_reported_once(spark, shifts):
    rota = [
        (1, "a", _at(1, 0), "late"), (2, "a", _at(2, 0), "early"),  # share 01:00 to 02:00 of the second day
        (3, "b", _at(1, 0), "late"), (4, "b", _at(1, 0), "late"), (5, "b", _at(1, 0), "late"),  # past midnight, three times
        (6, "c", _at(1, 0), "early"), (7, "c", _at(1, 0), "dawn"),  # one ends as the other starts
        (8, None, _at(1, 0), "early"), (9, None, _at(1, 0), "early"), (10, "d", _at(1, 0), "none"), (11, "d", _at(1, 0), "early"),
    ]
    found = staffing.rota_conflicts(spark.createDataFrame(rota, "row_id long, staff_id string, date timestamp_ntz, shift_id string"), shifts)
    night = (_at(1, 18), _at(2, 2))
    assert sorted(map(tuple, found.collect())) == [("a", 1, 2, _at(2, 1), _at(2, 2)), ("b", 3, 4, *night), ("b", 3, 5, *night), ("b", 4, 5, *night)]
