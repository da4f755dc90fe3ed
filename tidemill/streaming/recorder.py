"""Record a raw feed with its arrival metadata so that jobs can replay it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.sinks.recording import RecordingSink
from tidemill.sources.feeds import Feed
from tidemill.storage import Location
from tidemill.streaming.job import Job
from tidemill.streaming.options import RunOptions


def record_feed(
    spark: SparkSession, feed: Feed, data_dir: str, options: RunOptions
) -> DataFrame:
    """Append records from ``options.sources[feed.name]`` to the feed's recording exactly once."""
    if feed.name not in options.sources or not options.work_dir:
        raise ValueError(f"recording {feed.name} takes a source for it and a work_dir")
    job = Job(spark, f"record_{feed.name}", data_dir, options)
    output_dir = Location(spark, data_dir) / f"{feed.name}.parquet"
    sink = RecordingSink(feed, output_dir, job.folder / "numbers")
    job.run(options.sources[feed.name].arrivals(spark, feed), sink)
    return sink.read()
