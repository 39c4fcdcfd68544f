"""Spec splitting, URL binding, the dependency walk and the crawl loop."""

import datetime
from pyspark.sql import functions as F

from pollwright.functions.specs import explode_specs
from pollwright.operators import crawl as cr
from pollwright.operators.requests import build_requests


def test_spec_splitting(spark):
    df = spark.createDataFrame(
        [("a", "k_x:$['a,b'],k_y:$['x:y'], k_z:$.z", "k_w:$.w"), ("b", "-", None), ("c", "", "nocolon")],
        "id string, metrics string, metrics2 string")
    got = [(r.id, r.position, r.name, r.path) for r in explode_specs(df).orderBy("id", "position").collect()]
    assert got == [("a", 1, "k_x", "$['a,b']"), ("a", 2, "k_y", "$['x:y']"), ("a", 3, " k_z", "$.z"),
                   ("a", 4, "k_w", "$.w"), ("c", 1, "nocolon", None)]


def _bind(spark, url, values):
    pairs = spark.createDataFrame([("c", 1, url, values)],
                                  "child_id string, parent_exchange_id bigint, url string, "
                                  "values map<string,array<string>>")
    return sorted((r.url, r.ok, r.error) for r in cr.bind(pairs).collect())


def test_binding_rules(spark):
    assert _bind(spark, "/x/:key_a", {"key_a": ["1", "2"]}) == [("/x/1", True, None), ("/x/2", True, None)]
    assert _bind(spark, "/x/:key_a", {"key_a": []}) == []
    assert _bind(spark, "/x/:key_a/:key_b", {"key_a": ["1", "2"], "key_b": ["p", "q"]}) == [
        ("/x/1/p", True, None), ("/x/1/q", True, None), ("/x/2/p", True, None), ("/x/2/q", True, None)]
    assert _bind(spark, "/x?a=:key_a", {"key_a": ["1"]}) == [("/x?a=:key_a", True, None)]
    assert _bind(spark, "/x/:key_z", {"key_a": ["1"]}) == [(None, False, "unbound")]
    # A placeholder binds only its own whole name; values are percent-encoded.
    assert _bind(spark, "/x/:key_ab/:key_a", {"key_a": ["a b"], "key_ab": ["ü/~"]}) == [
        ("/x/%C3%BC%2F~/a%20b", True, None)]


def test_build_requests(spark):
    d = spark.createDataFrame([
        ("p", "POST", '{"b": "x y", "a": "1*~"}', '{"H": "v"}'),
        ("q", "post", '{"a": 1}', None),
        ("r", "POST", "{broken", "-"),
        ("s", "POST", "-", ""),
    ], "id string, method string, params string, headers string").withColumn("url", F.lit("http://h/x"))
    got = {r.id: r for r in build_requests(d).collect()}
    assert got["p"].http_method == "POST" and got["p"].form == "b=x%20y&a=1%2A~" and got["p"].header_map == {"H": "v"}
    assert got["q"].http_method == "GET" and got["q"].form is None and got["q"].valid
    assert got["r"].form is None and not got["r"].valid and got["r"].header_map == {}
    assert got["s"].form == "" and got["s"].valid


def test_crawl_levels_against_recorded_answers(spark):
    # Made-up endpoints and recorded answers for a three-level family.
    d = spark.createDataFrame([
        ("regions", "-", None, "http://api.invalid/regions", "key_region:$..['id']"),
        ("nations", "regions", None, "http://api.invalid/regions/:key_region/nations", "key_nation:$..['id']"),
        ("custs", "nations", None, "http://api.invalid/nations/:key_nation/customers", "key_records:$.data"),
        ("off", "regions", "invalid", "http://api.invalid/off/:key_region", None),
    ], "id string, metaref string, metastat string, url string, metrics string")
    archive = spark.createDataFrame([
        (1, "regions", "http://api.invalid/regions", 200, '[{"id":"1"},{"id":"2"}]'),
        (2, "nations", "http://api.invalid/regions/1/nations", 200, '[{"id":"10"}]'),
        (3, "nations", "http://api.invalid/regions/2/nations", 500, "{}"),
        (4, "custs", "http://api.invalid/nations/10/customers", 200, '{"data":[{"k":1}]}'),
    ], "exchange_id bigint, endpoint_id string, url string, status int, body string") \
        .withColumn("fetched_at", F.current_timestamp())
    rows = cr.crawl(d, cr.archive_transport(archive)).collect()
    got = sorted((r.level, r.id, r.url, r.status) for r in rows)
    assert got == [
        (0, "regions", "http://api.invalid/regions", 200),
        (1, "nations", "http://api.invalid/regions/1/nations", 200),
        (1, "nations", "http://api.invalid/regions/2/nations", 500),
        (2, "custs", "http://api.invalid/nations/10/customers", 200),
    ]


def test_recorded_answers_carry_values_instead_of_bodies(spark):
    d, archive = _family(spark, [("regions", "http://api.invalid/regions", 200, '[{"id":"1"}]', 0),
                                 ("sales", "http://api.invalid/1/sales?day=20260301", 200, "{}", 1)])
    send = cr.archive_transport(archive, cr.key_specs_of_parents(d))
    asked = d.select("id", "url", F.lit(None).cast("timestamp").alias("after"))
    assert "body" not in send(asked).columns
    got, plain = (sorted(map(str, cr.crawl(d, x).collect())) for x in (send, cr.archive_transport(archive)))
    assert got == plain and len(got) == 2


def _family(spark, fetches):
    """A made-up parent with one child per region id, and an archive of (id, url, status, body, minute)."""
    d = spark.createDataFrame([
        ("regions", "-", None, "http://api.invalid/regions", "key_region:$..['id']"),
        ("sales", "regions", None, "http://api.invalid/:key_region/sales?day={syncValue::DATE::86400000::yyyyMMdd}", None),
    ], "id string, metaref string, metastat string, url string, metrics string")
    archive = spark.createDataFrame(
        [(i, *x[:4], datetime.datetime(2026, 3, 1, 0, x[4])) for i, x in enumerate(fetches)],
        "exchange_id bigint, endpoint_id string, url string, status int, body string, fetched_at timestamp")
    return d, archive


def test_child_requests_get_the_first_answer_after_their_parent(spark):
    url = "http://api.invalid/1/sales?day="
    polls = [("regions", "http://api.invalid/regions", 200, '[{"id":"1"}]', m) for m in (0, 10, 20)]
    sales = [("sales", url + day, 200, "{}", m) for day, m in (("20260301", 1), ("20260302", 11), ("20260303", 12))]
    d, archive = _family(spark, polls + sales)
    # Every row stands twice in the archive.
    rows = cr.crawl(d, cr.archive_transport(archive.union(archive))).collect()
    got = sorted((r.level, r.parent_exchange_id is None, r.exchange_id if r.exchange_id is not None else -1) for r in rows)
    # The request after the last poll has no answer yet.
    assert got == [(0, True, 0), (0, True, 1), (0, True, 2), (1, False, -1), (1, False, 3), (1, False, 4)]


def test_only_fetched_descriptors_move_their_cursors(spark):
    from pollwright.plans.crawl import held_back

    url = "http://api.invalid/regions"
    for answer, held in (((200, '[{"id":"1"}]'), set()), ((500, "{}"), {"regions", "sales"}), ((200, "[]"), set())):
        d, archive = _family(spark, [("regions", url, *answer, 0), ("sales", "http://api.invalid/1/sales?day=1", 200, "{}", 1)])
        rows = cr.crawl(d, cr.archive_transport(archive))
        assert {r.id for r in held_back(d, rows).collect()} == held
    # The parent was not due, or does not exist: its child waits.
    rows = cr.crawl(d.where("id = 'sales'"), cr.archive_transport(archive))
    assert {r.id for r in held_back(d, rows).collect()} == {"sales"}


def test_child_without_url_gives_one_combination(spark):
    pairs = spark.createDataFrame([("c", None, {"key_a": ["1", "2"]})], "child_id string, url string, values map<string,array<string>>")
    (row,) = cr.bind(pairs).collect()
    assert row.ok and row.url is None and row.bindings == {}


def test_snapshot_and_messages_round_trip(spark, tmp_path):
    from pollwright.sources.snapshot import index_snapshot, message_sink

    src = str(tmp_path / "descriptors")
    # Made-up descriptors; the header value stands in for a credential.
    spark.createDataFrame([("a", "ES", "x", "secret"), ("b", "YARN", "y", "secret")],
                          "id string, apptype string, _id string, headers string").write.parquet(src)
    snap = index_snapshot(spark, src, where="apptype = 'ES'")
    assert snap.columns == ["id", "apptype", "headers"] and snap.count() == 1
    out = str(tmp_path / "messages")
    message_sink(snap, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ['{"id":"a","apptype":"ES"}']
