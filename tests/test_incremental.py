"""Cursor, due-time and state rules on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from pollwright.operators import incremental as inc

NOW = int(dt.datetime(2024, 1, 10, 15, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
DAY_WEEK = "{syncValue::DATE::86400000_604800000::yyyyMMdd}"
DAY = "{syncValue::DATE::86400000::yyyyMMdd}"
HOUR = "{syncValue::DATE::3600000::yyyyMMdd}"
LONG = "{syncValue::LONG::100::0}"

CURSOR_CASES = [
    ("a", f"/r?d={DAY_WEEK}", "20240101", "20240108"),   # the week step fits
    ("b", f"/r?d={DAY_WEEK}", "20240108", "20240109"),   # only the day step fits
    ("c", f"/r?d={DAY}", "20240110", "20240110"),        # caught up
    ("d", f"/r?d={DAY}", "-", "20240110"),               # first run
    ("e", f"/r?d={DAY}", "20240120", "20240110"),        # snaps back to now
    ("f", f"/r?d={HOUR}", "20240101", "20240101"),       # step finer than the pattern
    ("g", f"/r?o={LONG}", "-", "100"),                   # start plus step
    ("h", f"/r?o={LONG}", "100", "200"),                 # stored plus step
    ("i", "/r", "100", "-"),                             # no token clears the cursor
    ("j", f"/r?d={DAY}", "2024-01-01", None),            # stored value does not parse
    ("k", "/r?o={syncValue::LONG::1::9223372036854775807}", "-", None),  # beyond 64 bits
    ("l", f"/r?d={DAY}", None, "20240110"),              # never ran
]


def test_cursor_rules(spark):
    df = spark.createDataFrame([(i, u, s) for i, u, s, _ in CURSOR_CASES], "id string, url string, syncValue string")
    got = {r.id: r for r in inc.render_cursor(df, NOW).collect()}
    for i, url, _, want in CURSOR_CASES:
        r = got[i]
        assert r.sync_value == want, (i, r.sync_value, want)
        if want is None:
            assert r.failed
        elif "{" in url:
            assert r.rendered_url == url[: url.index("{")] + want
        else:
            assert r.rendered_url == url


def test_only_first_token_is_replaced(spark):
    url = f"/a/{DAY}/b/{DAY}?x=1"
    df = spark.createDataFrame([("x", url, "-")], "id string, url string, syncValue string")
    r = inc.render_cursor(df, NOW).first()
    assert r.rendered_url == f"/a/20240110/b/{DAY}?x=1"


def test_due_rules(spark):
    rows = [("z", 0, None), ("y", 0, 9999), ("a", 1000, None), ("b", 1000, 8999), ("c", 1000, 9000),
            ("m", -1, None), ("n", -1, 5000), ("q", -5, 1), ("u", None, None)]
    df = spark.createDataFrame(rows, "id string, schedule bigint, executeTime bigint")
    got = {r.id: r.d for r in df.select("id", inc.due(10000).alias("d")).collect()}
    assert got == {"z": True, "y": True, "a": True, "b": True, "c": False, "m": False, "n": True,
                   "q": False, "u": True}
    once = {r.id: r.d for r in df.select("id", inc.due(10000, run_once=True).alias("d")).collect()}
    assert once["m"] is True and once["n"] is False


def test_current_state_ties_and_commit(spark):
    state = spark.createDataFrame(
        [("a", 5, "20240101"), ("a", 7, "20240102"), ("a", 7, "20240103"), ("b", 1, "-"), ("orphan", 3, "9")],
        "id string, executeTime bigint, syncValue string")
    cur = {r.id: (r.executeTime, r.syncValue) for r in inc.current_state(state).collect()}
    assert cur["a"] == (7, "20240103")
    ran = spark.createDataFrame([("b", "42")], "id string, sync_value string")
    out = {r.id: (r.executeTime, r.syncValue) for r in inc.commit_state(state, ran, 99).collect()}
    assert out == {"a": (7, "20240103"), "b": (99, "42"), "orphan": (3, "9")}
