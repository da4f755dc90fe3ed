"""Stream monitoring jobs: micro-batch progress, throughput and consumer lag."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import asdict, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tidemill.functions.time import DAY, HOUR
from tidemill.operators.offsets import compute_consumer_lag, summarize_polls
from tidemill.operators.sales import sum_quantity_per_window
from tidemill.plans.color_counts import count_colors
from tidemill.session import cached
from tidemill.sinks.folders import ParquetAppendSink
from tidemill.sinks.ledger import CommitLog
from tidemill.sinks.tables import SnapshotTable
from tidemill.sources.feeds import CONSUMER_LOG, PURCHASES, TIMED_LINES, TOPIC_POLLS
from tidemill.streaming.feeding import FixedIntervalPacing
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions
from tidemill.streaming.progress import (
    EPOCH,
    PROGRESS_COLUMNS,
    BatchProgress,
    ProgressListener,
)
from tidemill.streaming.query import POLL_SECONDS
from tidemill.streaming.settings import TRACK_STATE_ROWS_SETTINGS, LateDataPolicy


def stream_progress_log(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Run the watermarked color count and log its progress metrics for each input batch.

    ``dropped_rows`` is counted after each task's partial aggregation by window and color,
    so it indicates late data but is not a count of input lines.
    """
    job = Job(
        spark,
        "stream_progress_log",
        data_dir,
        options,
        settings=TRACK_STATE_ROWS_SETTINGS,
    )
    progress_log = CommitLog(job.folder / "progress")

    def record_progress(progress: BatchProgress) -> None:
        if progress.input_rows:
            previous = progress_log.latest(before=progress.batch_id) or {}
            if previous.get("max_event_time") or previous.get("watermark"):
                progress = replace(progress, watermark=progress.watermark or EPOCH)
            batch_no = job.delivery_of(progress.batch_id)
            progress_log.save(
                progress.batch_id, {"batch_no": batch_no, **asdict(progress)}
            )

    counts = count_colors(job.inputs.deliveries(TIMED_LINES, "line"))
    with ProgressListener(spark, job.query_name(), record_progress):
        job.run(counts, job.target(ParquetAppendSink), late_rule=LateDataPolicy.STRICT)
    return progress_log.table(f"batch_no int, {PROGRESS_COLUMNS}").select(
        "batch_no",
        col("input_rows").alias("input_lines"),
        "min_event_time",
        "max_event_time",
        "watermark",
        "state_rows",
        "dropped_rows",
        "duration_ms",
    )


def live_throughput_monitor(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    pace_seconds: float = 0.5,
) -> DataFrame:
    """Poll two streaming purchase queries every second to detect when they fall behind.

    Returns one row per poll and query, with the metrics of its latest micro-batch. ``is_behind``
    is true if the input rate exceeded the processing rate, or the micro-batch overran the trigger
    interval. A replay simulates a live producer, sending an input batch every ``pace_seconds``.
    """
    job = Job(
        spark,
        "live_throughput_monitor",
        data_dir,
        options,
        settings=TRACK_STATE_ROWS_SETTINGS,
    )
    polls = CommitLog(job.folder / "polls")
    purchases = job.inputs.deliveries(PURCHASES, "purchased_at", "item", "quantity")
    is_replay = job.inputs.replay is not None
    queries = {
        name: job.query(
            totals,
            SnapshotTable(job.folder / name),
            "complete",
            by_clock=is_replay,
            label=name,
        )
        for name, totals in [
            ("daily_totals", sum_quantity_per_window(purchases, DAY)),
            ("item_hourly_totals", sum_quantity_per_window(purchases, HOUR, ["item"])),
        ]
    }

    def replay_or_wait() -> None:
        if is_replay:
            FixedIntervalPacing(pace_seconds).play(
                job.inputs.replay, job.deadline, *queries.values()
            )
        else:
            for query in queries.values():
                query.wait(job.deadline)

    def poll_progress() -> None:
        latest = {name: query.poll() for name, query in queries.items()}
        samples = [
            {"stream": name, **asdict(progress)}
            for name, progress in latest.items()
            if progress
        ]
        now = datetime.now(timezone.utc).isoformat()
        polls.save(
            polls.next_id,
            {"poll_no": polls.next_id, "polled_at": now, "samples": samples},
        )

    with ThreadPoolExecutor(1) as executor, job:
        for query in queries.values():
            query.start()
        future = executor.submit(replay_or_wait)
        while wait([future], POLL_SECONDS).not_done:
            poll_progress()
        poll_progress()
        future.result()

    exceeds_processing_rate = col("input_rows_per_second") > col(
        "processed_rows_per_second"
    )
    exceeds_trigger_interval = col("duration_ms") > options.interval_seconds * 1000
    return (
        polls.table(
            "poll_no bigint, polled_at timestamp, "
            f"samples array<struct<stream string, {PROGRESS_COLUMNS}>>"
        )
        .select("poll_no", "polled_at", inline("samples"))
        .drop("min_event_time", "max_event_time", "watermark", "dropped_rows")
        .withColumn("is_behind", exceeds_processing_rate | exceeds_trigger_interval)
    )


def topic_consumer_lag(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish the lag per consumer group and partition at each poll.

    The job does not consume the topics. It compares partition end offsets from ``topic_polls``
    with committed offsets from ``consumer_log``. A group starts at the latest offsets,
    accumulates lag while stopped, and resumes from its last commit.
    """
    job = Job(spark, "topic_consumer_lag", data_dir, options, compact_state=True)
    lag_table = job.target(SnapshotTable, "lag")

    def publish_lag(summaries: DataFrame, batch_id: int) -> None:
        with cached(summaries):
            lag_table.write(compute_consumer_lag(summaries), batch_id)

    polls = job.inputs.stream(TOPIC_POLLS)
    consumer_log = job.inputs.stream(CONSUMER_LOG)
    job.run(summarize_polls(polls, consumer_log), publish_lag, "complete")
    return lag_table.read()
