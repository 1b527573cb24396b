"""Physical plans have the shape the design relies on."""

from __future__ import annotations

from paceline.operators.activities import convert_activities
from paceline.operators.analytics import multisport_sessions
from paceline.operators.listings import current_activities, listing_positions
from paceline.operators.reports import long_run_summary
from paceline.plans import queries
from paceline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conversion_is_one_stage_without_python(spark, sf001):
    plan = _plan(convert_activities(read_table(spark, sf001, "activities")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_report_over_converted_rows_has_one_exchange(spark, sf001):
    plan = _plan(long_run_summary(convert_activities(read_table(spark, sf001, "activities"))))
    assert plan.count("Exchange") == 1
    assert "PushedFilters" in plan or "In(sport_type" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    plan = _plan(long_run_summary(convert_activities(acts)))
    assert "name:string" not in plan  # pruned column
    assert "sport_type" in plan and "In(sport_type" in plan


def test_hot_group_operators_use_no_per_athlete_window(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    log = read_table(spark, sf001, "fetch_log")
    for df in (listing_positions(acts), multisport_sessions(current_activities(acts, log))):
        plan = _plan(df)
        # Rows may be numbered within a slice of a group, never within a whole group.
        numbering = plan.count("Window [row_number() windowspecdefinition(")
        assert numbering == plan.count("Window [row_number() windowspecdefinition(__slice#")
        assert "RunningWindowFunction" not in plan
        assert "rangepartitioning" in plan.lower() or "Scan ExistingRDD" in plan or "checkpoint" in plan.lower()
    assert "InPandas" not in _plan(listing_positions(acts)) and "Python" not in _plan(listing_positions(acts))


def test_first_n_limits_rows_before_the_shuffle(spark, sf001):
    from paceline.operators.listings import first_n_activities

    plan = _plan(first_n_activities(read_table(spark, sf001, "activities"), 100))
    assert plan.count("WindowGroupLimit") >= 2


def test_pace_histogram_reads_its_own_columns_only(spark, sf001):
    plan = queries.pace_histogram(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = next(line for line in plan.splitlines() if "FileScan" in line and "moving_time" in line)
    assert "average_speed" not in read and "name" not in read.split("ReadSchema")[1]
