"""Streaming jobs over arriving feed files and audit events.

Every job takes a streaming DataFrame, writes to folders it is given and keeps its
progress in a checkpoint folder, so a restarted query neither loses nor repeats input:

* :func:`start_exact_dedupe` drops exact repeated lines with a watermark on the
  arrival time, so the state of a file is dropped once later files have arrived; the
  Parquet file sink commits each micro-batch exactly once.
* :func:`start_order_fact` keeps the order fact (and optionally the daily summary)
  current. Each micro-batch ranks its lines against the stored rows of the same items
  with the fact build's order_id and tie rules, so arrival order does not matter and a
  late re-delivery with a lower order_id changes nothing. The tables are snapshots
  numbered by micro-batch id, so a re-run micro-batch rewrites its own snapshot.
* :func:`start_run_status` folds audit events into the run log with a streaming
  aggregation whose state is one row per run.
* :func:`start_intake_monitor` counts arrivals per hour and file with a watermark, so
  finished hours leave the state store.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from orderflow.operators.audit import RUN_EVENT_SCHEMA
from orderflow.operators.cleaning import clean_lines
from orderflow.operators.dedupe import dedupe_latest
from orderflow.operators.fact import enrich
from orderflow.operators.joins import fits_broadcast
from orderflow.operators.feed import type_feed
from orderflow.operators.quality import raw_reject_reason
from orderflow.operators.summary import daily_category_sales
from orderflow.operators.warehouse import replace_dates, rows_on_dates
from orderflow.schemas import FILE_COLUMNS, ORDER_LINE_COLUMNS, RAW_FEED_COLUMNS, RUN_LOG_COLUMNS
from orderflow.sources import snapshots
from orderflow.sources.workspace import stored_for_now

RAW_FEED_SCHEMA = ", ".join(
    [f"{c} string" for c in RAW_FEED_COLUMNS] + ["source_file string", "received_at timestamp"]
)


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int = 8) -> DataFrame:
    """Raw feed lines from Parquet files landing under ``path`` (globs allowed), oldest
    files first, at most ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(RAW_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def read_event_stream(spark: SparkSession, path: str, files_per_trigger: int = 8) -> DataFrame:
    return (
        spark.readStream.schema(RUN_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


#: How long after the newest arrival a line may still come in. A delivery of several files
#: with one arrival time may spread over many micro-batches.
LATENESS = "7 days"


class LateRows(StreamingQueryListener):
    """Counts the rows that streams dropped as too late, over their whole life.

    Register it before the streams start, and ask :meth:`count` at any time or
    :meth:`final_count` once a stream has ended. A query's own progress reports are kept for
    its last micro-batches only.
    """

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._dropped: Counter[str] = Counter()
        self._ended: set[str] = set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        dropped = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        with self._changed:
            self._dropped[str(progress.runId)] += dropped

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def count(self, query: StreamingQuery) -> int:
        with self._changed:
            return self._dropped[str(query.runId)]

    def final_count(self, query: StreamingQuery, timeout: float = 60) -> int:
        """The count once all reports of an ended query have arrived."""
        with self._changed:
            if not self._changed.wait_for(lambda: str(query.runId) in self._ended, timeout):
                raise TimeoutError(f"no end of query {query.runId} was reported")
            return self._dropped[str(query.runId)]


def _run(writer: DataStreamWriter, spark: SparkSession, wait: bool, path: str | None = None) -> StreamingQuery:
    """Start a query; wait for it if asked to, and fail if it dropped rows as too late.

    Without waiting, register a :class:`LateRows` listener first to learn of dropped rows.
    """
    if not wait:
        return writer.start(path)
    late = LateRows()
    spark.streams.addListener(late)
    try:
        query = writer.start(path)
        query.awaitTermination()
        dropped = late.final_count(query)
    finally:
        spark.streams.removeListener(late)
    if dropped:
        raise RuntimeError(f"{dropped} rows came later than the stream waits for; raise the lateness")
    return query


# Exact repeats ---------------------------------------------------------------------


def exact_dedupe(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each distinct raw line once; lines are remembered for ``lateness``."""
    return lines.withWatermark("received_at", lateness).dropDuplicates(
        RAW_FEED_COLUMNS + FILE_COLUMNS
    )


def start_exact_dedupe(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, wait: bool = True
) -> StreamingQuery:
    writer = (
        exact_dedupe(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return _run(writer, lines.sparkSession, wait, sink_dir)


# The maintained fact ------------------------------------------------------------------


class FactUpdater:
    """foreachBatch handler that merges a micro-batch of raw lines into the fact.

    The fact snapshot written by micro-batch ``b`` is version ``b + 1``; micro-batch
    ``b`` reads the newest version at most ``b``. Replaying ``b`` therefore starts from
    the same state and rewrites the same snapshot.
    """

    def __init__(
        self,
        customers: DataFrame,
        products: DataFrame,
        fact_dir: str,
        summary_dir: str | None = None,
        run_id: str = "stream",
    ):
        self.customers = customers
        self.products = products
        # Size checks once per query, not once per micro-batch.
        self.small = (fits_broadcast(customers), fits_broadcast(products))
        self.fact_dir = fact_dir
        self.summary_dir = summary_dir
        self.run_id = run_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = dedupe_latest(clean_lines(type_feed(batch))).select(*ORDER_LINE_COLUMNS)
        previous = snapshots.read_version_at_most(spark, self.fact_dir, batch_id)
        with stored_for_now(lines, "new-lines") as candidates:
            if previous is None:
                dates = self._merge(batch_id, candidates)
            else:
                # only the keys of the whole fact are matched; items delivered again are few
                known = previous.select("order_item_id", "order_date").join(
                    candidates.select("order_item_id"), "order_item_id", "left_semi"
                )
                with stored_for_now(known, "known-items") as known:
                    dates = self._merge(batch_id, candidates, previous, known)
        if self.summary_dir is not None:
            self._update_summary(spark, batch_id, dates)

    def _merge(
        self,
        batch_id: int,
        best: DataFrame,
        previous: DataFrame | None = None,
        known: DataFrame | None = None,
    ) -> list[dt.date]:
        """Write the fact with the new lines ``best``; the dates that were rewritten.

        ``known`` holds the items of ``previous`` that are delivered again, with their dates.
        """
        touched = best.select("order_date")
        if previous is not None:
            touched = touched.unionByName(known.select("order_date"))
        # The dates a micro-batch touches are few (bounded by the calendar); collect them
        # before the write, which rewrites those dates only.
        dates = [r["order_date"] for r in touched.distinct().collect()]
        few = True
        if previous is not None:
            few = fits_broadcast(known)
            items = known.select("order_item_id")
            items = F.broadcast(items) if few else items
            before = rows_on_dates(previous, "order_date", dates)
            old = before.join(items, "order_item_id", "left_semi").select(*ORDER_LINE_COLUMNS)
            best = dedupe_latest(old.unionByName(best))
        merged = enrich(
            best, self.customers, self.products, self.run_id, small_dimensions=self.small, by_date=few
        )
        if previous is not None:
            kept = before.join(items, "order_item_id", "left_anti")
            merged = kept.unionByName(merged.select(*previous.columns))
        snapshots.write_version(
            merged,
            self.fact_dir,
            batch_id + 1,
            partition_by=["order_date"],
            replaced=None if previous is None else dates,
            # rows of items that are not delivered again are written from where they lie
            grouped=few,
        )
        return dates

    def _update_summary(self, spark, batch_id, dates) -> None:
        touched = spark.createDataFrame([(d,) for d in dates], "summary_date date")
        fact = snapshots.read_version_at_most(spark, self.fact_dir, batch_id + 1)
        day_rows = fact.join(
            F.broadcast(touched.withColumnRenamed("summary_date", "order_date")),
            "order_date",
            "left_semi",
        )
        fresh = daily_category_sales(day_rows)
        previous = snapshots.read_version_at_most(spark, self.summary_dir, batch_id)
        merged = fresh if previous is None else replace_dates(previous, fresh, touched, "summary_date")
        snapshots.write_version(merged, self.summary_dir, batch_id + 1)


def start_order_fact(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    fact_dir: str,
    checkpoint_dir: str,
    summary_dir: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    updater = FactUpdater(customers, products, fact_dir, summary_dir)
    writer = (
        lines.writeStream.foreachBatch(updater)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return _run(writer, lines.sparkSession, wait)


# Run status ------------------------------------------------------------------------


def run_state(events: DataFrame) -> DataFrame:
    """Per run: the earliest start and the latest end seen so far."""
    is_start = F.col("event") == "start"
    is_end = F.col("event") == "end"
    return events.groupBy("run_id").agg(
        F.min(F.when(is_start, F.struct("event_at", "dag_id", "execution_date"))).alias("_start"),
        F.max(
            F.when(
                is_end,
                F.struct("event_at", "status", "rows_extracted", "rows_loaded", "error_message"),
            )
        ).alias("_end"),
    )


def run_log_from_state(state: DataFrame) -> DataFrame:
    return state.where(F.col("_start").isNotNull()).select(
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


class KeyedUpsert:
    """foreachBatch handler replacing the rows of updated keys in a snapshot table."""

    def __init__(self, table_dir: str, keys: list[str]):
        self.table_dir = table_dir
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = snapshots.read_version_at_most(spark, self.table_dir, batch_id)
        if previous is None:
            merged = batch
        else:
            kept = previous.join(batch.select(*self.keys), self.keys, "left_anti")
            merged = kept.unionByName(batch)
        snapshots.write_version(merged, self.table_dir, batch_id + 1)


def start_run_status(
    events: DataFrame, table_dir: str, checkpoint_dir: str, wait: bool = True
) -> StreamingQuery:
    writer = (
        run_state(events)
        .writeStream.outputMode("update")
        .foreachBatch(KeyedUpsert(table_dir, ["run_id"]))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return _run(writer, events.sparkSession, wait)


# Intake per hour -------------------------------------------------------------------


def intake_counts(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Rows and rejected rows per arrival hour and file."""
    rejected = raw_reject_reason().isNotNull()
    return (
        lines.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", "1 hour").alias("_w"), "source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(rejected, 1).otherwise(0)).cast("bigint").alias("rejected_rows"),
        )
        .select(F.col("_w.start").alias("window_start"), "source_file", "rows", "rejected_rows")
    )


def start_intake_monitor(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, wait: bool = True
) -> StreamingQuery:
    writer = (
        intake_counts(lines)
        .writeStream.outputMode("update")
        .foreachBatch(KeyedUpsert(table_dir, ["window_start", "source_file"]))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return _run(writer, lines.sparkSession, wait)


def intake_per_hour(per_file: DataFrame) -> DataFrame:
    """Hourly intake from the per-(hour, file) table the monitor maintains."""
    return per_file.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("rejected_rows").cast("bigint").alias("rejected_rows"),
    )


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return snapshots.read_current(spark, table_dir)
