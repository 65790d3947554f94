"""Counts per day or hour on a stream, with a list emitted once when a period closes.

Rows belong to a period by their own date and may arrive until a lateness limit
after its end. Only arrival times move the stream on: the first row, of whatever
period, that arrives after the limit closes a period. A row dated ahead counts for
its period and closes nothing.

Each batch stores the counts of its new rows, the earliest arrival of each
period, and the lists of the periods that it closes, every one of them once. Final tables are
sums over the batches. The keys of rows seen are kept as state, so a copy counts
once whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexirank.functions import tokens
from lexirank.operators import index
from lexirank.operators.lexicon import Lexicon
from lexirank.operators.requests import normalize_requests
from lexirank.operators.stats import file_dates
from lexirank.outputs import read_parts
from lexirank.streaming.jobs import read_output, read_stream, run_until_caught_up, write_batch

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


class Periods(NamedTuple):
    """Periods of ``width`` microseconds, numbered from 1970, that stay open for ``late`` periods after their end."""

    width: int
    late: int

    def limit(self, period: Column | str) -> Column:
        return (F.col(period) if isinstance(period, str) else period) + 1 + self.late

    def of_arrival(self, arrived: Column) -> Column:
        """The last limit that had passed when a row arrived; a row that arrives at a limit is still in time."""
        return F.floor((F.unix_micros(arrived) - 1) / F.lit(self.width))


def _new_rows(rows: DataFrame, periods: Periods, key: list[str], arrived: str) -> DataFrame:
    """key, row, arrived: every new row that is in time, and without a key every new arrival time, late rows included."""
    in_time = F.col("period").isNotNull() & (periods.of_arrival(F.col(arrived)) < periods.limit("period"))
    content = F.struct(F.struct(*key).alias("key"), F.struct(*rows.columns).alias("row"))
    kinds = F.array(
        F.struct(F.when(in_time, content).alias("new"), F.lit(None).cast("timestamp").alias("arrived")),
        F.struct(F.when(F.lit(False), content).alias("new"), F.col(arrived).alias("arrived")),
    )
    split = rows.select(F.inline(kinds)).filter("new is not null or arrived is not null")
    return split.select("new.*", "arrived").dropDuplicates(["key", "arrived"])


def _closed(open_periods: DataFrame, arrivals: DataFrame, periods: Periods) -> DataFrame:
    """period, closed_by: the earliest arrival after the limit of each period, for those that have one.

    Both tables have one row per period, so they are ordered in one place.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    waiting = open_periods.select("period", periods.limit("period").alias("at"), nothing("timestamp").alias("first"))
    passed = arrivals.select(nothing("long").alias("period"), "at", "first")
    onward = Window.orderBy("at", F.col("first").isNotNull()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    matched = waiting.unionByName(passed).withColumn("closed_by", F.min("first").over(onward))
    return matched.filter("period is not null and closed_by is not null").select("period", "closed_by")


def count_periods(
    rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    periods: Periods,
    key: list[str],
    arrived: str,
    count: Callable[[DataFrame], DataFrame],
    listed: Callable[[DataFrame], DataFrame],
) -> None:
    """Run a stream of ``rows`` (with their period) until it has caught up.

    ``count`` turns new rows into counts n per period and anything else, and
    ``listed`` turns the summed counts of closed periods into what is emitted.
    """
    spark, root = rows.sparkSession, out_dir.rstrip("/")

    def build(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        batch = batch.persist()
        write_batch(spark, count(batch.filter("key is not null").select("row.*")), root, "counts", batch_id)
        times = batch.filter("arrived is not null").groupBy(periods.of_arrival(F.col("arrived")).alias("at"))
        write_batch(spark, times.agg(F.min("arrived").alias("first")), root, "arrivals", batch_id)
        batch.unpersist()
        so_far = lambda name: read_parts(spark, f"{root}/{name}", "batch=").filter(F.col("batch") <= batch_id).drop("batch")
        counts, emitted = so_far("counts"), read_parts(spark, f"{root}/emitted", "batch=")
        waiting = counts.select("period").distinct()
        if emitted is not None:
            waiting = waiting.join(emitted.filter(F.col("batch") < batch_id).select("period").distinct(), "period", "left_anti")
        closed = F.broadcast(_closed(waiting, so_far("arrivals"), periods))  # one row per period
        return {"emitted": listed(_summed(counts.join(closed, "period")))}

    run_until_caught_up(_new_rows(rows, periods, key, arrived), out_dir, checkpoint, build)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*[c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def _top(counts: DataFrame, n_top: int) -> DataFrame:
    order = Window.partitionBy("period").orderBy(F.desc("n"), F.asc("term"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n_top)


# --- the most frequent terms of each news day ------------------------------------


def daily_terms_feed(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, lex: Lexicon, late_days: int = 2,
    files_per_batch: int = 1, n_top: int = 10,
) -> None:
    """Count the non-stop lemmas of each news day; emit a day's ``n_top`` most frequent ones when it closes.

    A line's day is the date in its path. Lines that arrive more than
    ``late_days`` after the end of it are dropped.
    """

    def count(lines: DataFrame) -> DataFrame:
        words = lines.select("period", F.explode(tokens("text")).alias("token"))
        lemmas = index.with_lemma(index.remove_stopwords(words, lex), "token", lex, "term")
        return lemmas.groupBy("period", "term").agg(F.count(F.lit(1)).alias("n"))

    lines = file_dates(read_stream(spark, source_dir, "news_lines", files_per_batch)).select(
        "file_name", "line_no", "arrived_at", "text", F.unix_date("file_date").cast("long").alias("period")
    )
    count_periods(
        lines, out_dir, checkpoint, Periods(DAY, late_days), ["file_name", "line_no"], "arrived_at", count,
        lambda counts: _top(counts, n_top),
    )


def daily_top_terms(spark: SparkSession, out_dir: str, n: int = 10) -> DataFrame:
    """day, rank, term, n: the ``n`` most frequent terms of each news day so far."""
    top = _top(_summed(read_output(spark, out_dir, "counts").drop("batch")), n)
    return top.select(F.date_from_unix_date(F.col("period").cast("int")).alias("day"), "rank", "term", "n")


def emitted_daily_top_terms(spark: SparkSession, out_dir: str) -> DataFrame:
    """day, rank, term, n, closed_by: each closed day's list, with the arrival that closed it."""
    return read_output(spark, out_dir, "emitted").select(
        F.date_from_unix_date(F.col("period").cast("int")).alias("day"), "rank", "term", "n", "closed_by"
    )


# --- requests per hour -----------------------------------------------------------


def requests_per_hour_feed(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, late_minutes: int = 60, files_per_batch: int = 1
) -> None:
    """Count requests by hour of receipt (UTC) and mode; emit an hour when no request of it can come any more.

    Requests logged more than ``late_minutes`` after their receipt are dropped.
    """
    late = F.unix_micros("logged_at") - F.unix_micros("received_at") > F.lit(late_minutes * 60_000_000)
    hour = F.floor(F.unix_micros("received_at") / F.lit(HOUR))
    log = read_stream(spark, source_dir, "search_log", files_per_batch).withColumn("period", F.when(~late, hour))

    def count(rows: DataFrame) -> DataFrame:
        requests = normalize_requests(rows).withColumn("period", hour)
        return requests.groupBy("period", "mode_norm").agg(F.count(F.lit(1)).alias("n"))

    periods = Periods(HOUR, -(-late_minutes // 60))
    count_periods(log, out_dir, checkpoint, periods, ["request_id"], "logged_at", count, lambda counts: counts)


def _hours(counts: DataFrame) -> DataFrame:
    return counts.select(F.timestamp_micros(F.col("period") * HOUR).alias("hour"), "mode_norm", F.col("n").alias("requests"))


def requests_per_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """hour, mode_norm, requests over everything logged so far."""
    return _hours(_summed(read_output(spark, out_dir, "counts").drop("batch")))


def emitted_requests_per_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """hour, mode_norm, requests of the hours that have closed."""
    return _hours(read_output(spark, out_dir, "emitted"))
