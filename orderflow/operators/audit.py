"""The load job's audit trail as an append-only event table.

A run appends a ``start`` event when it begins and an ``end`` event when it finishes;
nothing is updated in place. The run log is a view over the events: per run, the
earliest start gives dag, execution date and start time (a second start never moves
it) and the latest end gives status, finish time, counts and error text. Exact
repeated events change nothing because only minima and maxima are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.quality import hours_after_day_end
from orderflow.schemas import RUN_LOG_COLUMNS

RUN_EVENT_SCHEMA = (
    "run_id string, dag_id string, execution_date date, event string, event_at timestamp, "
    "status string, rows_extracted bigint, rows_loaded bigint, error_message string"
)

#: Error text of the run that took a day's load back out of the warehouse.
WITHDRAWN = "load withdrawn"


def loaded_days(events: DataFrame) -> DataFrame:
    """Each day whose batch is in the warehouse: ``execution_date`` and the last loading ``run_id``.

    A run that loaded its rows counts even if the day then failed its checks. A day that was
    withdrawn counts again once it is loaded again.
    """
    withdrawn = F.col("error_message").eqNullSafe(WITHDRAWN)
    changes = events.where((F.col("event") == "end") & (F.col("rows_loaded").isNotNull() | withdrawn))
    last = F.max(F.struct("event_at", withdrawn.alias("withdrawn"), "run_id"))
    return (
        changes.groupBy("execution_date")
        .agg(last.alias("last"))
        .where(~F.col("last.withdrawn"))
        .select("execution_date", "last.run_id")
    )


def run_log_current(events: DataFrame) -> DataFrame:
    """One current row per run that has a start event."""
    starts = (
        events.where(F.col("event") == "start")
        .groupBy("run_id")
        .agg(
            F.min(F.struct("event_at", "dag_id", "execution_date")).alias("_start"),
        )
    )
    ends = (
        events.where(F.col("event") == "end")
        .groupBy("run_id")
        .agg(
            F.max(
                F.struct(
                    "event_at", "status", "rows_extracted", "rows_loaded", "error_message"
                )
            ).alias("_end")
        )
    )
    joined = starts.join(ends, "run_id", "left")
    return joined.select(
        "run_id",
        F.col("_start.dag_id").alias("dag_id"),
        F.col("_start.execution_date").alias("execution_date"),
        F.col("_start.event_at").alias("started_at"),
        F.coalesce(F.col("_end.status"), F.lit("RUNNING")).alias("status"),
        F.col("_end.event_at").alias("finished_at"),
        F.col("_end.rows_extracted").alias("rows_extracted"),
        F.col("_end.rows_loaded").alias("rows_loaded"),
        F.col("_end.error_message").alias("error_message"),
    ).select(*RUN_LOG_COLUMNS)


def daily_run_sla(run_log: DataFrame) -> DataFrame:
    """Per execution date: attempts, failures, unfinished runs, final status, lateness."""
    status = F.col("status")
    per_day = run_log.groupBy("execution_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "RUNNING").alias("unfinished"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("final_status"),
        F.min(F.when(status == "SUCCESS", F.col("finished_at"))).alias("first_success_at"),
    )
    return per_day.withColumn(
        "hours_late", hours_after_day_end(F.col("first_success_at"), F.col("execution_date"))
    )


def days_to_rerun(delivered_days: DataFrame, events: DataFrame) -> DataFrame:
    """Delivered days whose last load did not succeed: never ran, failed or unfinished.

    ``delivered_days`` has one ``execution_date`` column. A run belongs to the dates of
    its start events; its start is its earliest start and its status that of its latest
    end. A day's last run is the one started last (ties: greater run_id).
    """
    starts = (
        events.where(F.col("event") == "start")
        .select(
            "execution_date",
            "run_id",
            F.min("event_at").over(Window.partitionBy("run_id")).alias("_started"),
        )
        .distinct()
    )
    ends = (
        events.where(F.col("event") == "end")
        .groupBy("run_id")
        .agg(F.max(F.struct("event_at", "status")).alias("_end"))
    )
    runs = starts.join(ends, "run_id", "left").select(
        "execution_date",
        "run_id",
        "_started",
        F.coalesce(F.col("_end.status"), F.lit("RUNNING")).alias("_status"),
    )
    last = runs.groupBy("execution_date").agg(
        F.max(F.struct("_started", "run_id", "_status")).alias("_last")
    )
    joined = delivered_days.join(last, "execution_date", "left")
    reason = (
        F.when(F.col("_last").isNull(), F.lit("never_ran"))
        .when(F.col("_last._status") == "FAILED", F.lit("failed"))
        .when(F.col("_last._status") == "RUNNING", F.lit("unfinished"))
    )
    return joined.select(
        "execution_date",
        reason.alias("reason"),
        F.col("_last.run_id").alias("last_run_id"),
    ).where(F.col("reason").isNotNull())
