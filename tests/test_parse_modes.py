"""What parsing does with invalid click-log lines, on rows built here."""

from __future__ import annotations

import pytest

from logtally.plans import search_log as sl

# Made-up log lines: two good ones, then broken ones of every kind.
LINES = [
    "07:41:09\t0000000000000417\t[天气abc]\t5 1\tnews.example/w",
    "23:59:59 0000000000000001 [ab] 1 2 url.example extra",
    "00:00:01 0000000000000002 [a 7 8 url.example",
    "00:00:01 0000000000000002 [a b] 7 8 url.example",
    "",
    "\t　",
    "00:00:20\t0011\t[q]\t1\turl.example",
    "9:05:01\t0011\t[q]\t1 2\turl.example",
    "00:00:20\t0011\t[q]\t3x 2\turl.example",
    "00:00:20\t0011\t[q]\t1 99999999999\turl.example",
]


@pytest.fixture()
def raw(spark):
    rows = [("querylog/2026-11-01/a.log", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "log_file string, line_no long, line string")


def test_reasons(raw):
    reasons = {r.line_no: r.reason for r in sl.parse_lines(raw).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "bad_rank", 5: "blank", 6: "blank",
                       7: "too_few_fields", 8: "bad_time", 9: "bad_rank", 10: "bad_rank"}


def test_fields_by_position(raw):
    clicks = {r.line_no: r for r in sl.valid_clicks(raw).collect()}
    assert tuple(clicks[2])[3:] == ("23:59:59", "0000000000000001", "[ab]", 1, 2, "url.example")
    # A space inside the query shifts the later fields.
    assert tuple(clicks[3])[3:] == ("00:00:01", "0000000000000002", "[a", 7, 8, "url.example")
    assert str(clicks[1].log_day) == "2026-11-01"


def test_drop_keep_and_fail(spark, raw):
    assert sorted(r.line_no for r in sl.parse_search_log(raw, "drop").collect()) == [1, 2, 3]
    kept = sl.parse_search_log(raw, "keep").collect()
    assert len(kept) == len(LINES)
    assert all((r.reason is None) == (r.line is None) for r in kept)
    with pytest.raises(Exception):
        sl.parse_search_log(raw, "fail").select("query_time").collect()
    good = raw.where("line_no <= 3")
    assert sl.parse_search_log(good, "fail").count() == 3


def test_one_user_can_hold_the_whole_pair_ranking(spark):
    from logtally.functions import segment as seg

    # Made-up log: one user repeats many different terms, others search once.
    heavy = [f"00:00:{i:02d}\t0000000000000007\t[{'abcdefghijkl'[i % 12]}词]\t1 1\tu.example" for i in range(48)]
    light = [f"00:01:{i:02d}\t00000000000001{i:02d}\t[x]\t1 1\tu.example" for i in range(5)]
    rows = [("querylog/2026-11-01/a.log", i + 1, line) for i, line in enumerate(heavy + light)]
    raw = spark.createDataFrame(rows, "log_file string, line_no long, line string")
    pattern = seg.segment_pattern(["词"])
    top = sl.hot_user_terms(sl.valid_clicks(raw), pattern).orderBy("rank").collect()
    assert len(top) == 10
    assert {r.user_id for r in top} == {"0000000000000007"}
    assert [r.term for r in top][:2] == ["词", "a"]
