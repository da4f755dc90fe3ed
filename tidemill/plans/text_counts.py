"""Running counts and sums over a stream of plain text lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, hll_sketch_estimate, inline

from tidemill.functions.sketches import distinct_sketch, frequent_values
from tidemill.functions.text import parse_integer
from tidemill.sources.feeds import TEXT_LINES
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions

#: An aggregate function or its Spark SQL name.
Aggregate = Callable[[Column], Column] | str

SUMMARY_AGGREGATES: Mapping[str, Aggregate] = MappingProxyType(
    {
        "number_count": "count",
        "number_sum": "sum",
        "number_min": "min",
        "number_max": "max",
        "number_mean": "avg",
    }
)


def aggregate_numbers(
    lines: DataFrame, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Aggregate lines that parse as 32-bit integers, with one column per ``aggregates`` entry."""
    number = col("number")
    aggs = [
        (call_function(func, number) if isinstance(func, str) else func(number)).alias(
            name
        )
        for name, func in aggregates.items()
    ]
    return lines.select(parse_integer(col("line")).alias("number")).agg(*aggs)


def count_names(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct line, without trimming or normalizing it."""
    return lines.groupBy(col("line").alias("names")).agg(count("*").alias("name_count"))


def line_count(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Keep a running count of all lines in the text stream."""
    job = Job(spark, "line_count", data_dir, options, compact_state=True)
    return job.publish(
        job.inputs.stream(TEXT_LINES).agg(count("*").alias("number_of_lines"))
    )


def numeric_sum(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Keep a running sum of the lines that parse as integers, ignoring all others."""
    job = Job(spark, "numeric_sum", data_dir, options, compact_state=True)
    lines = job.inputs.stream(TEXT_LINES)
    return job.publish(aggregate_numbers(lines, {"sum_of_input_numbers": F.sum}))


def numeric_aggregates(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    aggregates: Mapping[str, Aggregate] = SUMMARY_AGGREGATES,
) -> DataFrame:
    """Compute the given running aggregates over the integers in the text stream."""
    job = Job(spark, "numeric_aggregates", data_dir, options, compact_state=True)
    return job.publish(aggregate_numbers(job.inputs.stream(TEXT_LINES), aggregates))


def name_counts(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Keep a running count per name, treating each full line as a name."""
    job = Job(spark, "name_counts", data_dir, options)
    return job.publish(count_names(job.inputs.stream(TEXT_LINES)))


def name_count_updates(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Append the name counts updated by each input batch to a changelog.

    A downstream store can apply the changelog incrementally without reading all counts.
    """
    job = Job(spark, "name_count_updates", data_dir, options)
    counts = count_names(job.inputs.deliveries(TEXT_LINES, "line"))
    return job.append_batches(counts, job.with_delivery, "update")


def distinct_names_approx(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Estimate the running distinct name count after each input batch, using 16 KB of state."""
    job = Job(spark, "distinct_names_approx", data_dir, options, compact_state=True)
    estimate = job.inputs.deliveries(TEXT_LINES, "line").agg(
        count("*").alias("line_count"),
        hll_sketch_estimate(distinct_sketch("line")).alias("distinct_names"),
    )
    return job.append_batches(estimate, job.with_delivery, "complete")


def frequent_names_approx(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the most frequent names (heavy hitters) using a fixed number of counters.

    Reports every name with a relative frequency of at least ``min_share`` and none below
    ``min_share - tolerance``. The sketch's error bound is half the tolerance, and the filter
    threshold is the midpoint of that range.
    """
    job = Job(spark, "frequent_names_approx", data_dir, options, compact_state=True)
    error_bound = tolerance / 2
    sketch = job.inputs.stream(TEXT_LINES).agg(
        count("*").alias("lines"),
        frequent_values("line", min_share - error_bound, error_bound).alias(
            "candidates"
        ),
    )

    def filter_frequent_names(state: DataFrame) -> DataFrame:
        return (
            state.select(
                "lines", inline("candidates").alias("names", "estimated_count")
            )
            .where(col("estimated_count") >= (min_share - error_bound) * col("lines"))
            .drop("lines")
        )

    return job.publish(sketch, filter_frequent_names)
