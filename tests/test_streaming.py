"""Test streaming jobs with late data, duplicates, restarts and crashes between writes."""

from datetime import datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.support import assert_rows, collect_column, write_rows
from tillhouse.plans.lake import Lake
from tillhouse.sources.tables import StoredTable
from tillhouse.streaming.alerts import OverdueOrders
from tillhouse.streaming.customers import CustomerFiles
from tillhouse.streaming.geolocation import ZipPositions
from tillhouse.streaming.job import STATE_STORE_SETTINGS
from tillhouse.streaming.replay import replay
from tillhouse.streaming.reviews import DeliveryReviews, LatestReviews
from tillhouse.streaming.totals import HourlyOrderActivity

START = datetime(2024, 11, 1)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake(spark)


@pytest.fixture
def deliver(tmp_path, lake, monkeypatch):
    """Provide a function that writes input files, runs a new job instance and returns its result.

    With ``crash``, the job fails right after committing its first table and is then restarted.
    """
    file_numbers = count()
    original_commit = StoredTable.commit

    def commit_then_fail(table, version):
        original_commit(table, version)
        raise OSError("planted")

    def run_job(job_factory, crash=False, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / name / f"{next(file_numbers)}.parquet", name, rows)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(StoredTable, "commit", commit_then_fail)
                job_factory(str(tmp_path), lake).catch_up()
        job = job_factory(str(tmp_path), lake)
        job.catch_up()
        return job.result()

    return run_job


def update(
    update_id: int, order_id: str, status: str, hour: int, delay: int = 0
) -> tuple:
    event_time = START + timedelta(hours=hour)
    return (
        update_id,
        event_time,
        event_time + timedelta(hours=delay),
        order_id,
        "c",
        status,
        *[None] * 5,
    )


def make_review(review_id: str, order_id: str, score: int, day: int) -> tuple:
    return (
        review_id,
        order_id,
        score,
        None,
        None,
        f"2024-11-{day:02d}",
        f"2024-11-{day:02d}",
    )


def test_late_duplicate_geolocation_counts_once_but_can_change_first_city(deliver):
    rio = ("999", -10.0, -50.0, "RJ", "AC")
    niteroi = ("00999", -20.0, -40.0, "Niterói", "SP")
    initial_df = deliver(ZipPositions, raw_geolocation=[(5, *niteroi), (9, *rio)])
    assert_rows(initial_df, [("00999", -15.0, -45.0, "niteroi", "SP", 2)])
    updated_df = deliver(ZipPositions, crash=True, raw_geolocation=[(1, *rio)])
    assert_rows(updated_df, [("00999", -15.0, -45.0, "rio de janeiro", "RJ", 2)])


def test_review_reassignment_reverts_order_to_previous_review_or_removes_it(deliver):
    reviews = [
        make_review("r1", "a", 1, 1),
        make_review("r2", "a", 2, 2),
        make_review("r3", "b", 3, 3),
    ]
    initial_df = deliver(LatestReviews, raw_reviews=reviews)
    assert_rows(initial_df, [("a", "r2", 2, False, 2), ("b", "r3", 3, False, 1)])
    reassigned_reviews = [
        make_review("r2", "c", 4, 5),
        make_review("r3", "c", 5, 4),
        reviews[2],
    ]
    updated_df = deliver(LatestReviews, crash=True, raw_reviews=reassigned_reviews)
    assert_rows(updated_df, [("a", "r1", 1, False, 1), ("c", "r2", 4, False, 2)])


def test_deliveries_and_reviews_join_regardless_of_arrival_order(deliver):
    def make_order(order_id: str) -> tuple:
        return order_id, "c", None, None, None, None, str(START), None

    def select_ids(df):
        return df.select("order_id", "review_id")

    early_review = make_review("early", "b", 5, 1)
    initial_df = deliver(
        DeliveryReviews,
        raw_orders=[make_order("a"), make_order("z")],
        raw_reviews=[early_review],
    )
    assert_rows(select_ids(initial_df), [("a", None), ("z", None)])
    reviews = [
        early_review,
        make_review("just", "a", 5, 8),
        make_review("too late", "z", 5, 9),
    ]
    updated_df = deliver(
        DeliveryReviews, crash=True, raw_orders=[make_order("b")], raw_reviews=reviews
    )
    assert_rows(select_ids(updated_df), [("a", "just"), ("b", "early"), ("z", None)])


def test_alerts_fire_for_inactive_orders_and_are_retracted_by_late_updates(deliver):
    def run_alerts(*updates, crash=False):
        return sorted(
            collect_column(
                deliver(OverdueOrders, crash, order_updates=updates), "order_id"
            )
        )

    approvals = update(1, "a", "approved", 0), update(2, "b", " Approved", 0)
    assert run_alerts(*approvals, update(3, "other", "created", 72)) == []
    assert run_alerts(update(4, "other", "created", 73), crash=True) == ["a", "b"]
    assert run_alerts(update(5, "a", "shipped", 72, delay=300)) == ["b"]


def test_single_row_batch_does_not_rewrite_existing_data(deliver, lake):
    approvals = [update(n, f"o{n}", "approved", n) for n in range(200)]
    deliver(OverdueOrders, order_updates=approvals)
    tables = [
        lake.table(name) for name in ("overdue_orders", "overdue_orders_watch_list")
    ]
    original_folders = [table.version().folders for table in tables]
    alerts_df = deliver(
        OverdueOrders, order_updates=[update(200, "new", "created", 200)]
    )
    assert sorted(collect_column(alerts_df, "order_id")) == sorted(
        f"o{n}" for n in range(128)
    )
    for table, folders in zip(tables, original_folders, strict=True):
        assert table.version().folders[:-1] == folders
        assert collect_column(
            table.read(table.version().part(slice(-1, None))), "order_id"
        ) == ["o127"]


def test_stream_can_be_created_after_session_builder_sets_checkpoint_dir(
    spark, lake, tmp_path
):
    def set_checkpoint_dir(path: str) -> None:
        SparkSession.builder.config("spark.checkpoint.dir", path).getOrCreate()

    original_dir = spark.conf.get("spark.checkpoint.dir")
    set_checkpoint_dir(str(tmp_path))
    try:
        stream_df = OverdueOrders(str(tmp_path), lake).reader().format("rate").load()
    finally:
        set_checkpoint_dir(original_dir)
    assert STATE_STORE_SETTINGS.items() <= stream_df.sparkSession.conf.getAll.items()


def test_late_updates_are_deduplicated_and_stored_separately(deliver, lake):
    late_update = update(1, "a", "created", 0, delay=25)
    deliver(HourlyOrderActivity, order_updates=[late_update])
    next_batch = [late_update, update(2, "b", "CREATED", 0, delay=24)]
    assert_rows(
        deliver(HourlyOrderActivity, True, order_updates=next_batch),
        [(START, "created", 1, 1)],
    )
    assert_rows(lake.read("late_order_updates"), [late_update])


def test_backlog_processing_respects_max_bytes_per_batch(
    deliver, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(HourlyOrderActivity, "max_bytes_per_batch", 1)
    for update_id in range(2):
        path = tmp_path / "order_updates" / f"{update_id}.parquet"
        write_rows(path, "order_updates", [update(update_id, "a", "created", 0)])
    assert_rows(deliver(HourlyOrderActivity), [(START, "created", 2, 0)])
    assert lake.table(HourlyOrderActivity.name).version().batch_id == 1


def test_running_stream_processes_files_as_they_arrive(lake, tmp_path):
    job = HourlyOrderActivity(str(tmp_path), lake)
    query = job.start(every="200 milliseconds")
    try:
        for file_number in (1, 2):
            staged_file = tmp_path / f"{file_number}.parquet"
            write_rows(
                staged_file, "order_updates", [update(file_number, "a", "created", 0)]
            )
            staged_file.rename(tmp_path / "order_updates" / staged_file.name)
            # Wait twice: the first call may return on a listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(job.result(), [(START, "created", file_number, 0)])
    finally:
        query.stop()


def test_replay_rejects_job_that_has_already_run(spark, deliver, lake, awkward_dir):
    deliver(OverdueOrders, order_updates=[update(1, "a", "approved", 0)])
    with pytest.raises(FileExistsError):
        replay(spark, awkward_dir, lake.folder, OverdueOrders)


def test_job_raises_when_output_table_exists_without_checkpoint(spark, deliver, lake):
    lake.table(OverdueOrders.name).replace(spark.range(1), batch_id=5)
    with pytest.raises(FileNotFoundError):
        deliver(OverdueOrders)


def test_each_customer_file_is_ingested_once(deliver, lake, tmp_path):
    landing_dir = Path(tmp_path, *CustomerFiles.inputs)
    landing_dir.mkdir()
    (landing_dir / "1.csv").write_text("customer_zip_code_prefix,customer_id\n1310,a\n")
    deliver(CustomerFiles)
    (landing_dir / "2.csv").write_text("customer_id\na\nb,surplus\n")
    customers_df = deliver(CustomerFiles, crash=True)
    assert_rows(
        customers_df,
        [(1, "a", None, "01310", None, None), (2, "a", None, None, None, None)],
    )
    assert_rows(
        lake.read("live_customers_quarantine"), [(2, 2, "overlong", "b,surplus")]
    )
