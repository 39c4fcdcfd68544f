"""Cluster reports and the change audit on small tables made up for the tests, with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pollwright.plans import clusters, history
from pollwright.sources.tables import DESCRIPTOR_COLUMNS


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One cluster behind several endpoints, and an endpoint without an application name."""
    def rejections(n):
        return [{"ip": "1", "bulk.rejected": str(n)}]

    polls = [
        ("pool", "thread_pool", rejections(5), at(1, 1)), ("pool", "thread_pool", rejections(9), at(1, 5)),
        ("pool", "thread_pool", rejections(2), at(2, 5)), ("pool", "thread_pool", rejections(2), at(2, 6)),
        ("nodes", "nodes", [{"ip": "1", "heap.percent": "40", "load": "1.5"}, {"ip": "2", "heap.percent": "70"}], at(1, 2)),
        ("nodes", "nodes", [{"ip": "1", "heap.percent": None, "load": "2"}], at(1, 5)), ("nodes", "nodes", [{"ip": "1", "heap.percent": "9"}], at(2, 7)),
        ("disk", "allocation", [{"ip": "1", "disk.percent": "61", "shards": "1"}, {"ip": "1", "disk.percent": "3"}], at(2, 5)),
        ("health", "health", [{"status": "red", "node.total": "4"}], at(1, 3)), ("health", "health", [{"status": "green", "node.total": "3"}], at(1, 4)),
        ("health", "health", [{"status": "odd"}], at(3)), ("count", "count", [{"count": "12"}], at(4)), ("unnamed", "count", [{"count": "99"}], at(4))]
    path = str(tmp_path_factory.mktemp("clusters"))
    rows = [(i, e, f"http://h.invalid/_cat/{u}", 200, json.dumps(b), t) for i, (e, u, b, t) in enumerate(polls)]
    spark.createDataFrame(rows + rows[:2], "exchange_id bigint, endpoint_id string, url string, status int, body string, fetched_at timestamp").write.parquet(
        f"{path}/responses.parquet")
    spark.createDataFrame([(e, None if e == "unnamed" else "c") for e in sorted({p[0] for p in polls})], "id string, appname string").write.parquet(
        f"{path}/endpoints.parquet")
    return path


def test_a_day_has_the_figures_of_all_endpoints(spark, folder):
    found = sorted(map(tuple, clusters.cluster_daily_report(spark, folder).collect()))
    assert found == [
        ("c", at(1).date(), None, "red", 3, None, 70, 4), ("c", at(2).date(), None, None, None, 61, 9, 2), ("c", at(4).date(), 12, None, None, None, None, None)]


def test_rejections_see_only_earlier_polls(spark, folder):
    found = sorted(map(tuple, clusters.rejection_context(spark, folder).collect()), key=lambda r: r[3])
    assert found == [
        ("c", "pool", "1", 1, at(1, 5), 4, at(1, 5), None, 2.0, None, "green"), ("c", "pool", "1", 2, at(2, 5), 2, at(1, 5), None, 2.0, 61, "green")]


def test_changes_are_listed_field_by_field(spark, tmp_path):
    # The headers are made up.
    rows = [("a", {"url": "u", "headers": "token: x", "schedule": 5}), ("b", {"url": "-"})]
    changes = [(2, at(1), "upsert", "a", {"url": "u", "headers": "token: y"}), (1, at(2), "delete", "a", {}), (3, at(2), "upsert", "a", {"url": "v"}),
               (4, at(3), "upsert", "a", {"url": "v"}), (5, at(1), "upsert", "b", {"url": ""}), (6, at(1), "delete", "none", {"url": "z"})]
    columns = {c: F.col("f")[c].cast("bigint" if c == "schedule" else "string").alias(c) for c in DESCRIPTOR_COLUMNS if c != "id"}

    def write(data, schema, name, *kept):
        text = [(*r[:-1], {k: str(v) for k, v in r[-1].items()}) for r in data]
        spark.createDataFrame(text, schema).select(*kept, *columns.values()).write.parquet(f"{tmp_path}/{name}.parquet")

    write(rows, "id string, f map<string,string>", "endpoints", "id")
    write(changes + changes[:2], "change_id bigint, changed_at timestamp, op string, id string, f map<string,string>", "endpoint_changes",
          "change_id", "changed_at", "op", "id")
    found = sorted(((r.change_id, r.id, r.action, r.field, r.old_value, r.new_value) for r in history.descriptor_change_audit(
        spark, str(tmp_path)).collect()), key=lambda r: (r[0], r[3]))
    assert found == [
        (1, "a", "delete", "headers", "***", None), (1, "a", "delete", "url", "u", None), (2, "a", "update", "headers", "***", "***"),
        (2, "a", "update", "schedule", "5", None), (3, "a", "create", "url", None, "v"), (5, "b", "update", "url", "-", "")]
