"""Streams of small made-up feed files: periods that close, alerts, copies, and stops midway."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from lexirank.operators.lexicon import build_lexicon
from lexirank.sources.tables import SCHEMAS
from lexirank.streaming import  periods

MARCH = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(day, hour=12):
    return MARCH + timedelta(days=day - 1, hours=hour)


@pytest.fixture(scope="module")
def lex(spark):
    stop = spark.createDataFrame([("es_base", 0, "la")], SCHEMAS["stop_lines"])
    lemmas = spark.createDataFrame([("es_principal", 0, "casas casa")], SCHEMAS["lemma_lines"])
    return build_lexicon(stop, lemmas)


def deliver(spark, folder, table, *files):
    """Each list of rows becomes a file, in this order."""
    for rows in files:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
    return folder


def line(path_day, n, arrived, text):
    return (f"feeds/a/2026-03-{path_day}/a-{n}.txt", 0, "a", arrived, text)


FEED = [
    [line("10", 1, at(10), "la casa"), line("20", 2, at(10), "lluvia")],  # the second is dated ten days ahead
    [line("11", 3, at(11), "casas casa"), line("12", 4, at(12), "mar mar sol")],
    [line("10", 5, at(12, 23), "sol sol sol"), line("10", 1, at(10), "la casa")],  # still in time; a copy
    [line("10", 6, at(13, 1), "tarde"), ("unsorted.txt", 0, None, at(14), "nada")],  # too late; undated
    [line("20", 7, at(21), "lluvia")],
]
FINAL = {10: [("sol", 3), ("casa", 1)], 11: [("casa", 2)], 12: [("mar", 2), ("sol", 1)], 20: [("lluvia", 2)]}


def lists(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.day, r.rank)):
        out.setdefault(r.day.day, []).append((r.term, r.n))
    return out


def test_hours_close_once_and_late_requests_are_dropped(spark, tmp_path):
    asked = lambda i, received, logged, mode: (i, 1, received, logged, "web", mode, ["a"], None, 5)
    log = deliver(
        spark, f"{tmp_path}/in", "search_log",
        [asked(1, at(1, 10), at(1, 10), "terms"), asked(2, at(1, 10), at(1, 11), " TERMS")],
        [asked(2, at(1, 10), at(1, 11), " TERMS"), asked(3, at(1, 10), at(1, 12), "text"), asked(4, at(1, 12), at(1, 13), None)],
    )
    periods.requests_per_hour_feed(spark, log, f"{tmp_path}/out", f"{tmp_path}/out/_checkpoint")
    rows = lambda df: sorted((r.hour.astimezone(timezone.utc).hour, r.mode_norm, r.requests) for r in df.collect())
    assert rows(periods.requests_per_hour(spark, f"{tmp_path}/out")) == [(10, "terms", 2), (12, None, 1)]
    assert rows(periods.emitted_requests_per_hour(spark, f"{tmp_path}/out")) == [(10, "terms", 2)]
