"""Jobs over the history of exchanges, on small tables made up for the tests."""

import datetime as dt
import json

import pytest

from pollwright.operators.versions import read_version, write_version
from pollwright.plans import history
from pollwright.streaming import rejections

EXCHANGES = ("exchange_id bigint, endpoint_id string, method string, url string, form string, status int, body string, "
             "fetched_at timestamp, stored_at timestamp")
DESCRIPTORS = "id string, url string, metastat string, appname string, metrics string"


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def write(spark, folder, exchanges, descriptors=(), changes=()):
    """Tables of exchanges (id, endpoint, url, status, body, fetched_at), descriptors and changes."""
    rows = [(i, e, "GET", u, None, s, b, t, t) for i, e, u, s, b, t in exchanges]
    spark.createDataFrame(rows, EXCHANGES).write.parquet(f"{folder}/responses.parquet")
    spark.createDataFrame(list(descriptors), DESCRIPTORS).write.parquet(f"{folder}/endpoints.parquet")
    spark.createDataFrame(list(changes), f"change_id bigint, changed_at timestamp, op string, {DESCRIPTORS}").write.parquet(
        f"{folder}/endpoint_changes.parquet")
    return str(folder)


def test_outages_span_days_and_stay_apart(spark, tmp_path):
    states = [(1, at(1), 500), (2, at(1, 1), 200), (3, at(1, 23), 404), (4, at(2, 5), 503), (5, at(4), 404), (6, at(4), 200), (7, at(5), 204)]
    rows = [(i, "a", "u", s, "", t) for i, t, s in states] + [(8, "b", "u", 200, "", at(1)), (9, "c", "u", 500, "", at(2))]
    found = history.endpoint_outages(spark, write(spark, tmp_path, rows + rows[2:4])).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        ("a", 1, at(1), at(1), at(1, 1), 1, [500]), ("a", 3, at(1, 23), at(4), at(4), 3, [404, 503]),
        ("a", 7, at(5), at(5), None, 1, [204]), ("c", 9, at(2), at(2), None, 1, [500])]


def test_values_come_from_the_version_in_force(spark, tmp_path):
    body = '{"x": 1, "y": 2}'
    rows = [(i, "a", "u", 200, body, at(i)) for i in range(1, 8)] + [(20, "new", "u", 200, body, at(1)), (21, "new", "u", 200, body, at(3))]
    changes = [
        (7, at(3), "upsert", "a", "u", None, "late", "v:$.y"), (5, at(3), "upsert", "a", "u", None, "early", "v:$.z"),
        (6, at(5), "upsert", "a", "u", "invalid", None, None), (3, at(6), "upsert", "a", "u", None, None, None),
        (9, at(7), "delete", "a", None, None, None, None), (8, at(2), "upsert", "new", "u", None, "n", "v:$.x")]
    folder = write(spark, tmp_path, rows, [("a", "u", None, "first", "v:$.x")], changes + changes[:2])
    found = {r.exchange_id: (r.change_id, r.appname, r.vals) for r in history.reextract_by_version(spark, folder).collect()}
    assert found == {1: (None, "first", {"v": "1"}), 2: (None, "first", {"v": "1"}), 3: (7, "late", {"v": "2"}), 4: (7, "late", {"v": "2"}),
                     6: (3, None, {}), 21: (8, "n", {"v": "1"})}


@pytest.fixture(scope="module")
def crawled(spark, tmp_path_factory):
    """A descriptor with a day cursor and a device key, one with a number, one without a cursor."""
    day = "http://h/d.v/:key_d/r?day={syncValue::DATE::86400000_172800000::yyyyMMdd}&x=1"
    fetched = [("A", 1, 200), ("A", 2, 500), ("A", 4, 404), ("A", 4, 200), ("B", 1, 200), ("B", 2, 200), ("B", 4, 503)]
    rows = [(i, "days", f"http://h/d.v/{d}/r?day=2026030{n}&x=1", s, "", at(n, 1, i)) for i, (d, n, s) in enumerate(fetched)]
    rows += [(20, "days", "http://h/dxv/A/r?day=20260309&x=1", 200, "", at(9)), (21, "days", "http://h/d.v/A/r?day=soon&x=1", 200, "", at(8))]
    rows += [(30, "numbers", "http://h/9", 200, "", at(1)), (31, "numbers", "http://h/10", 200, "", at(1)), (32, "numbers", "http://h/11", 500, "", at(1)),
             (40, "plain", "http://h/p", 200, "", at(1)), (41, "failing", "http://h/f", 500, "", at(1))]
    descriptors = [("days", day, None, None, None), ("numbers", "http://h/{syncValue::ID::1::5}", "invalid", None, None),
                   ("plain", "http://h/p", None, None, None), ("failing", "http://h/f", None, None, None), ("never", None, None, None, None)]
    return write(spark, tmp_path_factory.mktemp("crawled"), rows + rows[:3], descriptors)


def test_state_is_rebuilt_from_complete_cursors(spark, crawled, tmp_path):
    found = {r.id: (r.executeTime, r.syncValue) for r in history.poll_state_rebuild(spark, crawled, str(tmp_path)).collect()}
    ms = {n: int(at(n).replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for n in (1, 9)}
    assert found == {"days": (ms[9], "20260301"), "numbers": (ms[1], "10"), "plain": (ms[1], "-")}
    assert read_version(spark, str(tmp_path)).count() == 3


def test_periods_without_a_success_are_listed(spark, crawled):
    found = sorted(map(tuple, history.cursor_gap_backfill(spark, crawled).collect()))
    url = "http://h/d.v/{}/r?day=2026030{}&x=1".format
    assert found == [
        ("days", url("A", 2), "20260302", 1, 500), ("days", url("A", 3), "20260303", 0, None),
        ("days", url("B", 3), "20260303", 0, None), ("days", url("B", 4), "20260304", 1, 503)]


def test_half_written_versions_are_not_read(spark, tmp_path):
    folder = str(tmp_path)
    assert read_version(spark, folder) is None
    assert write_version(spark.range(3), folder) == 1
    (tmp_path / "version=2").mkdir()
    assert read_version(spark, folder).count() == 3
    assert write_version(spark.range(5), folder) == 2 and read_version(spark, folder).count() == 5


def test_rejection_windows_are_the_same_wherever_the_stream_stops(spark, tmp_path):
    # Polls every 7 hours over 6 days; some are stored up to two days late, which changes earlier deltas.
    values = [3, 5, 5, 9, 2, 4, 11, 11, 12, 1, 1, 6, 8, 8, 20, 21, 0, 2, 3, 9]
    rows = []
    for i, v in enumerate(values):
        fetched = at(1) + dt.timedelta(hours=7 * i)
        stored = fetched + dt.timedelta(hours=40 if i % 5 == 2 else 0)
        body = json.dumps([{"ip": "10.0.0.1", "bulk.rejected": str(v)}, {"ip": "10.0.0.2", "bulk.rejected": str(i)}])
        rows.append((i, "e", "GET", "http://h/_cat/thread_pool", None, 200, body, fetched, stored))
    spark.createDataFrame(rows + rows[4:9], EXCHANGES).coalesce(1).write.parquet(f"{tmp_path}/responses.parquet")
    expected = [("e", "10.0.0.1", rows[i][7].replace(minute=0), 1, v - values[i - 1] if v >= values[i - 1] else v, int(v < values[i - 1]))
                for i, v in enumerate(values) if i]
    expected = sorted(expected + [("e", "10.0.0.2", r[7], 1, 1, 0) for r in rows[1:]])
    assert sorted(map(tuple, rejections.rejection_window_stream(spark, str(tmp_path)).collect())) == expected
    for stops in ((0.5,), (0.2, 0.7, 0.8)):
        assert sorted(map(tuple, rejections.rejection_window_stream_resume(spark, str(tmp_path), stops).collect())) == expected
