"""End-to-end refresh in one application: raw to silver, gold, quality checks and warehouse load."""

import logging
import threading
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.jobs.figures import record_refresh
from tillhouse.jobs.gold import store_gold
from tillhouse.jobs.publishing import load_gold, table_totals
from tillhouse.jobs.silver import run_cleaning, store_silver
from tillhouse.jobs.validation import check_lake
from tillhouse.operators.profiling import count_table_rows
from tillhouse.plans.lake import Lake
from tillhouse.plans.layers import GOLD, LAYERS, SILVER
from tillhouse.quality.runner import get_failed_checks, summarize
from tillhouse.runtime.journal import CommitLog
from tillhouse.runtime.literals import literal_frame
from tillhouse.runtime.session import map_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS_PER_RUN = 2
GOLD_TASK = "gold"
METRICS_TASK = "figures"


class QualityError(RuntimeError):
    """Raised when quality checks fail in a refresh with ``fail_on_violation`` set."""


class RefreshState:
    """Persistent state of one refresh: every task attempt across all of its runs."""

    def __init__(self, lake: Lake, resume: bool, profile: bool):
        run_log = CommitLog(lake.spark, f"{lake.folder}/refreshes/runs")
        last_run = run_log.latest() if resume else None
        refresh_id = last_run["refresh_id"] if last_run else uuid.uuid4().hex
        self._run_no = last_run["run_no"] + 1 if last_run else 1
        # Metrics must cover all tables or none, so a resumed refresh keeps its original setting.
        self.profile = last_run.get("profile", False) if last_run else profile
        run_log.append(
            {"refresh_id": refresh_id, "run_no": self._run_no, "profile": self.profile}
        )
        self._journal = CommitLog(lake.spark, f"{lake.folder}/refreshes/{refresh_id}")
        self._tries = self._journal.records()
        self._lock = threading.Lock()

    def finished_in(self, task: str) -> int | None:
        """Return the number of the run in which the task succeeded, or None if it has not."""
        return next(
            (t["run_no"] for t in self._tries_of(task) if t["error"] is None), None
        )

    def failed_tries(self, task: str) -> int:
        """Return the number of failed attempts for the task."""
        return sum(attempt["error"] is not None for attempt in self._tries_of(task))

    def complete(self, task: str, task_fn: Callable[[], object]) -> None:
        """Run a task unless it has already succeeded, retrying once on failure."""
        if self.finished_in(task) is not None:
            return
        for attempt_no in range(1, MAX_ATTEMPTS_PER_RUN + 1):
            try:
                task_fn()
            except Exception as error:
                log.warning("Try %d of task %s failed: %s", attempt_no, task, error)
                self._record(task, f"{type(error).__name__}: {error}")
                if attempt_no == MAX_ATTEMPTS_PER_RUN:
                    raise
            else:
                self._record(task, None)
                return

    def _tries_of(self, task: str) -> list[dict]:
        return [attempt for attempt in self._tries if attempt["task"] == task]

    def _record(self, task: str, error: str | None) -> None:
        attempt = {"task": task, "run_no": self._run_no, "error": error}
        with self._lock:
            self._journal.append(attempt)
            self._tries.append(attempt)


def build_layers(
    source: RawSource, lake: Lake, resume: bool = False, profile: bool = True
) -> RefreshState:
    """Write the nine silver tables concurrently, then the gold tables once all have succeeded.

    :param resume: resume the lake's last refresh, skipping the tables it completed.
    :param profile: add the raw export profiles and the join audits to the lake's audit trail.
        Profiling shuffles every row of the export, or a hash of each row.
    """
    state = RefreshState(lake, resume, profile)

    def clean_table(name: str) -> None:
        if state.profile:
            run_cleaning(source, lake, name)
        else:
            store_silver(source, lake, [name])

    map_concurrently(
        lake.spark,
        lambda name: state.complete(name, partial(clean_table, name)),
        SILVER,
    )
    state.complete(GOLD_TASK, partial(store_gold, lake))
    if state.profile:
        state.complete(METRICS_TASK, partial(record_refresh, lake))
    return state


def progress_report(lake: Lake, state: RefreshState) -> DataFrame:
    """Return each table's successful run, failed attempts and row count for a completed refresh."""
    tasks = {name: GOLD_TASK if name in GOLD else name for name in LAYERS}
    history_df = literal_frame(
        lake.spark,
        [
            (name, state.finished_in(t), state.failed_tries(t))
            for name, t in tasks.items()
        ],
        "table_name string, built_in_run int, failed_tries int",
    )
    return history_df.join(_stored_row_counts(lake), "table_name")


def refresh(
    spark: SparkSession,
    source: str | RawSource,
    lake_dir: str | None = None,
    warehouse: Warehouse | None = None,
    *,
    resume: bool = False,
    profile: bool = True,
    fail_on_violation: bool = False,
) -> DataFrame:
    """Rebuild the lake from a directory of exports, validate it and optionally load the warehouse.

    Returns each table's layer, row count and number of failed checks; the full report is written to
    the lake. Failed checks are non-blocking unless ``fail_on_violation`` is set, which keeps bad
    data out of the warehouse. CSV records with too many fields are quarantined; see
    :func:`intake_report`. For ``resume`` and ``profile``, see :func:`build_layers`.
    """
    lake = Lake(spark, lake_dir)
    raw_source = RawSource(spark, source) if isinstance(source, str) else source
    build_layers(raw_source, lake, resume, profile)
    report_df = check_lake(lake)
    if fail_on_violation and (failed_checks := get_failed_checks(report_df)):
        raise QualityError(f"Checks {failed_checks} failed")
    if warehouse is not None:
        load_gold(lake, warehouse)
    layer = when(col("table_name").isin(*GOLD), "gold").otherwise("silver")
    return (
        _stored_row_counts(lake)
        .join(summarize(report_df), "table_name")
        .select("table_name", layer.alias("layer"), "row_count", "checks_failed")
    )


def intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, rejected CSV record count and revenue per table of a refreshed lake."""
    lake = Lake(spark, data_dir)
    quarantine_tables = {name: lake.table(f"{name}_quarantine") for name in SILVER}
    rejected_dfs = {
        name: table.read()
        for name, table in quarantine_tables.items()
        if table.exists()
    }
    return (
        table_totals({name: lake.read(name) for name in LAYERS})
        .join(
            count_table_rows(spark, rejected_dfs).toDF("table_name", "refused"),
            "table_name",
            "left",
        )
        .selectExpr(
            "table_name",
            "row_count",
            "zeroifnull(refused) AS refused_records",
            "revenue",
        )
    )


def _stored_row_counts(lake: Lake) -> DataFrame:
    return count_table_rows(lake.spark, {name: lake.read(name) for name in LAYERS})
