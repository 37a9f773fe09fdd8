"""Term-based reports against plain-Python versions over the same valid lines."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from conftest import python_cutter

from logtally.functions import segment as seg
from logtally.plans import log_reports, search_log
from logtally.sources.tables import read_table

EXCLUDED = {".", "+"}


@pytest.fixture(scope="module")
def lines(spark, small_tables):
    """Valid clicks with their terms, segmented in Python."""
    words = [r.term for r in seg.dictionary_words(read_table(spark, small_tables, "term_dictionary")).collect()]
    cut = python_cutter(set(words))
    clicks = search_log.valid_clicks(read_table(spark, small_tables, "query_log")).collect()
    out = []
    for c in clicks:
        terms = cut(c.query.replace("[", "").replace("]", ""))
        out.append((c, terms))
    return out, set(words)


def ranked(counter, k, key=lambda kv: (-kv[1], kv[0])):
    return [(i + 1, *kv) for i, kv in enumerate(sorted(counter.items(), key=key)[:k])]


def flat(rank_key_n):
    return [(r, *(k if isinstance(k, tuple) else (k,)), n) for r, k, n in rank_key_n]


def test_hot_terms(spark, small_tables, lines):
    data, _ = lines
    counts = Counter(t for _, ts in data for t in ts if t not in EXCLUDED)
    expected = flat(ranked(counts, 10))
    got = [tuple(r) for r in search_log.run_hot_terms(spark, small_tables).orderBy("rank").collect()]
    assert got == expected


def test_hot_user_terms_is_one_global_ranking(spark, small_tables, lines):
    data, _ = lines
    counts = Counter((c.user_id, t) for c, ts in data for t in ts if t not in EXCLUDED)
    expected = flat(ranked(counts, 10))
    got = [tuple(r) for r in search_log.run_hot_user_terms(spark, small_tables).orderBy("rank").collect()]
    assert got == expected


def test_segment_terms_positions(spark, small_tables, lines):
    data, _ = lines
    expected = sorted(
        (c.log_file, c.line_no, i, c.user_id, t) for c, ts in data for i, t in enumerate(ts)
    )
    got = sorted(tuple(r) for r in search_log.run_segment_terms(spark, small_tables).collect())
    assert got == expected


def test_daily_hot_terms_and_term_daily_counts(spark, small_tables, lines):
    data, _ = lines
    per_day = defaultdict(Counter)
    users = defaultdict(set)
    for c, ts in data:
        for t in ts:
            if t not in EXCLUDED:
                per_day[c.log_day][t] += 1
                users[(c.log_day, t)].add(c.user_id)
    expected_top = sorted(
        (day, r, t, n) for day, cnt in per_day.items() for r, t, n in ranked(cnt, 10)
    )
    got_top = sorted(tuple(r) for r in log_reports.run_daily_hot_terms(spark, small_tables).collect())
    assert got_top == expected_top
    expected_counts = sorted(
        (day, t, n, len(users[(day, t)])) for day, cnt in per_day.items() for t, n in cnt.items()
    )
    got_counts = sorted(tuple(r) for r in log_reports.run_term_daily_counts(spark, small_tables).collect())
    assert got_counts == expected_counts


def test_hot_terms_by_hour_and_user_top_terms(spark, small_tables, lines):
    data, _ = lines
    per_hour, per_user = defaultdict(Counter), defaultdict(Counter)
    for c, ts in data:
        for t in ts:
            if t not in EXCLUDED:
                per_hour[c.query_time[:2]][t] += 1
                per_user[c.user_id][t] += 1
    exp_hour = sorted((h, r, t, n) for h, cnt in per_hour.items() for r, t, n in ranked(cnt, 5))
    got_hour = sorted(tuple(r) for r in log_reports.run_hot_terms_by_hour(spark, small_tables).collect())
    assert got_hour == exp_hour
    exp_user = sorted((u, r, t, n) for u, cnt in per_user.items() for r, t, n in ranked(cnt, 3))
    got_user = sorted(tuple(r) for r in log_reports.run_user_top_terms(spark, small_tables).collect())
    assert got_user == exp_user


def test_users_per_term_exact_and_estimated(spark, small_tables, lines):
    data, _ = lines
    n, users = Counter(), defaultdict(set)
    for c, ts in data:
        for t in ts:
            if t not in EXCLUDED:
                n[t] += 1
                users[t].add(c.user_id)
    exact = sorted((t, n[t], len(users[t])) for t in n)
    got = sorted(tuple(r) for r in log_reports.run_distinct_users_per_term(spark, small_tables).collect())
    assert got == exact
    approx = {r.term: (r.n, r.users_estimate) for r in log_reports.run_approx_users_per_term(spark, small_tables).collect()}
    assert set(approx) == set(n)
    for t, (count, est) in approx.items():
        assert count == n[t]
        assert est >= 1 and abs(est - len(users[t])) <= 0.05 * len(users[t])


def test_unknown_terms(spark, small_tables, lines):
    data, words = lines
    n, users = Counter(), defaultdict(set)
    for c, ts in data:
        for t in ts:
            if t not in words:
                n[t] += 1
                users[t].add(c.user_id)
    expected = sorted((t, n[t], len(users[t])) for t in n)
    got = sorted(tuple(r) for r in log_reports.run_unknown_terms(spark, small_tables).collect())
    assert got == expected


def test_term_pairs_against_all_pairs(spark, small_tables, lines):
    data, _ = lines
    counts = Counter()
    for _, ts in data:
        kept = sorted(set(t for t in ts if t not in EXCLUDED))
        counts.update(itertools.combinations(kept, 2))
    expected = [(r, a, b, n) for r, (a, b), n in ranked(counts, 20)]
    got = [tuple(r) for r in log_reports.run_term_pairs(spark, small_tables).orderBy("rank").collect()]
    assert got == expected


def test_heavy_terms_thresholds(spark, small_tables, lines):
    data, _ = lines
    counts = Counter(t for _, ts in data for t in ts if t not in EXCLUDED)
    total = sum(counts.values())
    got = {r.term: r.n_estimate for r in log_reports.run_approx_heavy_terms(spark, small_tables).collect()}
    for t, f in counts.items():
        if f >= 0.001 * total:
            assert t in got
        if f < 0.0009 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.0001 * total


def test_daily_users_and_length_quantiles(spark, small_tables, lines):
    data, _ = lines
    users, lengths = defaultdict(set), defaultdict(list)
    for c, _ in data:
        users[c.log_day].add(c.user_id)
        lengths[c.log_day].append(len(c.query.replace("[", "").replace("]", "")))
    est = {r.log_day: r.users_estimate for r in log_reports.run_approx_daily_users(spark, small_tables).collect()}
    assert set(est) == set(users)
    for day, e in est.items():
        assert abs(e - len(users[day])) <= 0.05 * len(users[day])
    for r in log_reports.run_approx_query_length_quantiles(spark, small_tables).collect():
        values = sorted(lengths[r.log_day])
        size = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v)
            hi = size - 1 - values[::-1].index(v)
            target = q * size
            assert lo - 0.01 * size - 1 <= target <= hi + 0.01 * size + 1


def test_sample_is_reproducible_and_sized(spark, small_tables, lines):
    data, _ = lines
    first = sorted(tuple(r) for r in log_reports.run_sample_log_lines(spark, small_tables).collect())
    second = sorted(tuple(r) for r in log_reports.run_sample_log_lines(spark, small_tables).collect())
    assert first == second
    n, f = len(data), 0.01
    assert abs(len(first) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    keys = {(c.log_file, c.line_no) for c, _ in data}
    assert all((r[0], r[1]) in keys for r in first)
