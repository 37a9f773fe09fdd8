"""Returning users, waiting times and bursts against exact counts and brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from conftest import duckdb_rows, normalized, python_cutter

from logtally.functions import segment as seg
from logtally.plans import audience, bursts, search_log
from logtally.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
@pytest.mark.parametrize(("job", "sql"), [
    (audience.run_user_retention, audience.USER_RETENTION_SQL), (audience.run_first_click_latency, audience.FIRST_CLICK_LATENCY_SQL),
    (bursts.run_user_click_bursts, bursts.USER_CLICK_BURSTS_SQL),
])
def test_equals_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert normalized(job(spark, tables).collect()) == normalized(duckdb_rows(tables, sql)[1])


def test_returning_users_are_close_to_exact_counts(spark, small_tables):
    days = defaultdict(set)
    for r in search_log.valid_clicks(read_table(spark, small_tables, "query_log")).select("log_day", "user_id").distinct().collect():
        days[r.log_day].add(r.user_id)
    got = {(r.first_day, r.last_day): (r.users_estimate, r.returning_estimate) for r in audience.run_returning_users_by_period(spark, small_tables).collect()}
    assert len(got) == len(days) * (len(days) + 1) // 2
    for (first, last), (users, returning) in got.items():
        period = set().union(*(u for d, u in days.items() if first <= d <= last))
        before = set().union(*(u for d, u in days.items() if d < first))
        assert users == pytest.approx(len(period), rel=0.05)
        assert abs(returning - len(period & before)) <= 0.05 * len(period | before)


def dense_bursts(r: dict[int, int], d: dict[int, int]) -> list[tuple[int, int]]:
    """Bursts as (first hour, hours), from the costs of both states in every hour."""
    hours = range(min(d), max(d) + 1)
    p = sum(r.values()) / sum(d.values())
    if p >= 0.5:
        return []
    cost = lambda h, q: -r.get(h, 0) * math.log(q) - (d.get(h, 0) - r.get(h, 0)) * math.log(1 - q)
    # Rounding makes ties out of sums in another order.
    pick = lambda *ways: min(ways, key=lambda w: (round(w[0], 7), w[1]))
    calm, raised = (0.0, 0, ()), (math.inf, 0, ())
    for h in hours:
        start = pick(calm, raised)
        new = (start[0] + math.log(len(hours)) + cost(h, 2 * p), start[1] + 1, (*start[2], (h, 1)))
        on = (raised[0] + cost(h, 2 * p), raised[1] + 1, (*raised[2][:-1], (raised[2][-1][0], raised[2][-1][1] + 1)) if raised[2] else ())
        calm, raised = (start[0] + cost(h, p), *start[1:]), pick(new, on)
    return list(pick(calm, raised)[2])


def test_raised_runs_equal_the_dense_search():
    rng = random.Random(8)
    found = 0
    for _ in range(300):
        d = {h: rng.randint(1, 60) for h in range(60) if rng.random() < 0.9}
        busy = range(at := rng.randrange(50), at + rng.randint(1, 8))
        r = {h: n for h in d if (n := sum(rng.random() < (0.3 if h in busy else 0.03) for _ in range(d[h])))}
        if r:
            hour, before = sorted(r), lambda h: sum(n for k, n in d.items() if k < h)
            usual = sum(r.values()) / sum(d.values())
            runs = bursts.raised_runs([r[h] for h in hour], [d[h] for h in hour], list(map(before, hour)), hour, usual, math.log(max(d) - min(d) + 1))
            got = [(hour[a], hour[b] - hour[a] + 1) for a, b in runs]
            assert got == dense_bursts(r, d)
            found += len(got)
    assert found > 100


def test_bursts_of_the_log(spark, small_tables):
    words = {r.term for r in seg.dictionary_words(read_table(spark, small_tables, "term_dictionary")).collect()}
    cut, users, terms = python_cutter(words), defaultdict(set), defaultdict(lambda: defaultdict(set))
    for c in search_log.valid_clicks(read_table(spark, small_tables, "query_log")).collect():
        hour = c.log_day.toordinal() * 24 + int(c.query_time[:2])
        users[hour].add(c.user_id)
        for term in set(cut(c.query.translate({91: None, 93: None}))) - {".", "+"}:
            terms[term][hour].add(c.user_id)
    d = {h: len(u) for h, u in users.items()}
    want = {}
    for term, own in terms.items():
        r = {h: len(u) for h, u in own.items()}
        for first, n in dense_bursts(r, d):
            in_run = range(first, first + n)
            want[term, first] = (n, sum(r.get(h, 0) for h in in_run), sum(r.values()) / sum(d.values()) * sum(d.get(h, 0) for h in in_run))
    rows = bursts.run_term_bursts(spark, small_tables).selectExpr("term", "unix_seconds(burst_start) div 3600 + 719163 * 24 h", "hours", "user_hours", "expected").collect()
    got = {(r.term, r.h): tuple(r)[2:] for r in rows}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_busiest_minute_across_hours(spark):
    # Made-up clicks of one user around midnight and of one with repeated lines.
    times = ["2026-11-01 23:59:30", "2026-11-01 23:59:58", "2026-11-02 00:00:29", "2026-11-02 00:00:30", "2026-11-02 00:00:31", "2026-11-02 07:00:00"]
    rows = [("a", *t.split()) for t in times] + [("b", "2026-11-01", "10:00:00")] * 3
    clicks = spark.createDataFrame(rows, "user_id string, day string, query_time string").selectExpr("user_id", "date(day) log_day", "query_time")
    got = {r.user_id: tuple(r)[1:] for r in bursts.user_click_bursts(clicks).selectExpr("user_id", "clicks", "peak_clicks", "string(peak_start) s").collect()}
    assert got == {"a": (6, 4, "2026-11-01 23:59:58"), "b": (3, 3, "2026-11-01 10:00:00")}
