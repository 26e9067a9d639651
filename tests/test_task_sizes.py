"""Tests that jobs with row fan-out scale their task count with input size, regardless of the session setting."""

from tests.support import assert_matches_sql, time_at, make_event, write_tables
from tillwright import session
from tillwright.jobs import JOBS


def measure_max_stage_tasks(spark, monkeypatch, job_name, data_dir):
    """Run the job at 100 rows per task, verify its result and return the highest task count of any stage."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", data_dir)
    try:
        assert_matches_sql(JOBS[job_name](spark, data_dir), JOBS[job_name], data_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert spark.conf.getAll == original_conf
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(data_dir)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def write_shop_tables(n_events, data_dir):
    events = [
        make_event(
            n, time_at(hours=n), user_id=n % 7, product_id=n % 5, event_type="view"
        )
        for n in range(n_events)
    ]
    return write_tables(
        data_dir,
        activity_log=events,
        products=[{"product_id": n, "category_id": n} for n in range(4)],
    )


def test_cube_task_count_accounts_for_8x_fan_out(spark, monkeypatch, tmp_path):
    assert (
        measure_max_stage_tasks(
            spark, monkeypatch, "activity_cube", write_shop_tables(300, tmp_path)
        )
        >= 8 * 300 / 100
    )


def test_sliding_window_task_count_accounts_for_4x_fan_out(
    spark, monkeypatch, tmp_path
):
    assert (
        measure_max_stage_tasks(
            spark,
            monkeypatch,
            "sliding_activity_buckets",
            write_shop_tables(500, tmp_path),
        )
        >= 4 * 500 / 100
    )


def test_basket_tasks_scale_with_pairs_and_popular_parts_are_counted_correctly(
    spark, monkeypatch, tmp_path
):
    line_items = [
        {"l_orderkey": n // 5, "l_partkey": n % 5 and n % 47 + 1} for n in range(500)
    ]
    monkeypatch.setattr("tillwright.operators.baskets.POPULAR_ITEM", 20)
    n_tasks = measure_max_stage_tasks(
        spark,
        monkeypatch,
        "parts_bought_together",
        write_tables(tmp_path, lineitem=line_items),
    )
    assert n_tasks >= 4 * 500 / 100
