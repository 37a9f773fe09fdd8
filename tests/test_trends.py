"""Reformulations and term trends against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from conftest import python_cutter

from logtally.functions import segment as seg
from logtally.plans import search_log, trends
from logtally.sources.tables import read_table


def seconds(c):
    h, m, s = map(int, c.query_time.split(":"))
    return (c.log_day - dt.date(1970, 1, 1)).days * 86400 + h * 3600 + m * 60 + s


def test_query_reformulations(spark, small_tables):
    clicks = search_log.valid_clicks(read_table(spark, small_tables, "query_log")).collect()
    per_user = defaultdict(list)
    for c in clicks:
        per_user[c.user_id].append((seconds(c), c.log_file, c.line_no, c.query.replace("[", "").replace("]", "")))
    steps = Counter()
    for events in per_user.values():
        events.sort()
        for (t0, _, _, q0), (t1, _, _, q1) in zip(events, events[1:]):
            if t1 - t0 <= 1800 and q0 != q1:
                steps[(q0, q1)] += 1
    expected = [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(sorted(steps.items(), key=lambda kv: (-kv[1], kv[0]))[:20])]
    got = [tuple(r) for r in trends.run_query_reformulations(spark, small_tables).orderBy("rank").collect()]
    assert got == expected


def test_term_trend_changes(spark, small_tables):
    words = [r.term for r in seg.dictionary_words(read_table(spark, small_tables, "term_dictionary")).collect()]
    cut = python_cutter(set(words))
    clicks = search_log.valid_clicks(read_table(spark, small_tables, "query_log")).collect()
    daily = Counter()
    for c in clicks:
        for t in cut(c.query.replace("[", "").replace("]", "")):
            if t not in {".", "+"}:
                daily[(c.log_day, t)] += 1
    first, last = min(d for d, _ in daily), max(d for d, _ in daily)
    terms = {t for _, t in daily}
    rows = []
    day = first + dt.timedelta(days=7)
    while day <= last:
        for t in terms:
            past = sum(daily.get((day - dt.timedelta(days=i), t), 0) for i in range(1, 8))
            n = daily.get((day, t), 0)
            if n or past:
                rows.append((day, t, n, past / 7, n - past / 7))
        day += dt.timedelta(days=1)

    def first_of_each_term(ordered):
        return list({r[1]: r for r in reversed(ordered)}.values())

    rises = sorted(first_of_each_term(sorted(rows, key=lambda r: (-r[4], r[0]))), key=lambda r: (-r[4], r[0], r[1]))[:20]
    falls = sorted(first_of_each_term(sorted(rows, key=lambda r: (r[4], r[0]))), key=lambda r: (r[4], r[0], r[1]))[:20]
    got = trends.run_term_trend_changes(spark, small_tables).collect()
    got_rises = [(r.log_day, r.term, r.n) for r in sorted((r for r in got if r.kind == "rise"), key=lambda r: r["rank"])]
    got_falls = [(r.log_day, r.term, r.n) for r in sorted((r for r in got if r.kind == "fall"), key=lambda r: r["rank"])]
    assert len({term for _, term, _ in got_rises}) == len(got_rises)
    assert got_rises == [(r[0], r[1], r[2]) for r in rises]
    assert got_falls == [(r[0], r[1], r[2]) for r in falls]


def test_query_abandonment(spark, small_tables):
    from logtally.plans import log_reports

    clicks = search_log.valid_clicks(read_table(spark, small_tables, "query_log")).collect()
    per_user = defaultdict(list)
    for c in clicks:
        per_user[c.user_id].append((seconds(c), c.log_file, c.line_no, c.query.replace("[", "").replace("]", ""), c.result_rank))
    best = {}
    for user, events in per_user.items():
        events.sort()
        session, last = 0, None
        for t, _, _, q, r in events:
            if last is None or t - last > 1800:
                session += 1
            last = t
            key = (user, session, q)
            best[key] = min(best.get(key, r), r)
    sessions, abandoned = Counter(), Counter()
    for (_, _, q), r in best.items():
        sessions[q] += 1
        abandoned[q] += r > 3
    order = sorted(sessions, key=lambda q: (-abandoned[q], -sessions[q], q))[:20]
    expected = [(i + 1, q, sessions[q], abandoned[q]) for i, q in enumerate(order)]
    got = [(r["rank"], r.query_text, r.sessions, r.abandoned)
           for r in log_reports.run_query_abandonment(spark, small_tables).orderBy("rank").collect()]
    assert got == expected


def test_hourly_query_mix(spark, small_tables):
    from logtally.plans import log_reports

    clicks = search_log.valid_clicks(read_table(spark, small_tables, "query_log")).collect()
    per_hour = defaultdict(Counter)
    for c in clicks:
        per_hour[c.query_time[:2]][c.query.replace("[", "").replace("]", "")] += 1
    expected = {}
    for hour, counts in per_hour.items():
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
        lines = sum(counts.values())
        top_lines = sum(n for _, n in top)
        expected[hour] = (lines, len(counts), top_lines, round(top_lines / lines, 9))
    got = {r.hour: (r.lines, r.queries, r.top_lines, round(r.top_share, 9))
           for r in log_reports.run_hourly_query_mix(spark, small_tables).collect()}
    assert got == expected
