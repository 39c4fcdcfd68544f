"""Dependent fetches: children bound from their parents' responses.

A child descriptor names its parent in ``metaref``; its URL template holds
``/:key_x`` placeholders that the parent's ``key_`` metric values fill.  A
list value gives one request per element and several lists give every
combination.  A placeholder the parent does not supply fails the pair
(``error = 'unbound'``) instead of being sent literally.

The crawl runs level by level: each level joins only the newest level's
successful requests to the children waiting on them, so finished rows are
never reshuffled, and it stops when a level makes no request.  Each level is
written once to the checkpoint folder, with the values it extracted instead
of its bodies: reading the result again repeats no call.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwright.functions.specs import compiled_spec_array
from pollwright.functions.text import percent_encode
from pollwright.operators.descriptors import enabled, is_root
from pollwright.operators.extract import evaluate_specs, latest_by_name, wide_values
from pollwright.operators.live import live_transport, replay_sessions
from pollwright.operators.requests import build_requests
from pollwright.session import scratch_path

PLACEHOLDER = r"/:([A-Za-z0-9_]+)"
PLACEHOLDER_SPLIT = r"/:[A-Za-z0-9_]+"


def children_of(descriptors: DataFrame) -> DataFrame:
    """Enabled non-root descriptors: (child_id, parent_id, url)."""
    return descriptors.where(enabled() & ~is_root()).select(
        F.col("id").alias("child_id"), F.col("metaref").alias("parent_id"), "url")


def join_children(children: DataFrame, parent_exchanges: DataFrame) -> DataFrame:
    """Pair each child with every successful exchange of its parent; a child
    with none passes through once, waiting (parent_exchange_id NULL)."""
    p = parent_exchanges.select(F.col("endpoint_id").alias("__pid"),
                                F.col("exchange_id").alias("parent_exchange_id"))
    j = children.join(p, children.parent_id == p.__pid, "left").drop("__pid")
    return j.withColumn("waiting", F.col("parent_exchange_id").isNull())


def binding_values(evaluated: DataFrame, results: str = "results") -> Column:
    """MAP name -> ARRAY<STRING> of bindable values per ``key_`` spec.

    A scalar gives one value, a list one per element; JSON null, a missing
    path, a null element or an unparseable body give NULL (unbound).
    """
    keys = f"filter({latest_by_name(results)}, bk -> startswith(bk.name, 'key_'))"
    vals = (
        "CASE WHEN NOT bv.parsed OR NOT bv.supported THEN NULL "
        "WHEN bv.definite THEN CASE WHEN bv.kind IS NULL OR bv.kind = 'null' THEN NULL "
        "WHEN bv.kind = 'array' THEN transform(from_json(bv.text, 'array<variant>'), be -> "
        "IF(be IS NULL OR is_variant_null(be), NULL, "
        "IF(substring_index(schema_of_variant(be), '<', 1) = 'STRING', variant_get(be, '$', 'string'), "
        "to_json(be)))) "
        "ELSE array(bv.value) END "
        "ELSE bv.matches END"
    )
    clean = f"IF(exists({vals}, bn -> bn IS NULL), NULL, {vals})"
    return F.expr(f"map_from_entries(transform({keys}, bv -> struct(bv.name, {clean})))")


def bind(pairs: DataFrame, values: str = "values", url: str = "url") -> DataFrame:
    """Requests from (child, parent exchange) pairs and the parent's values.

    Adds ``bindings`` (name -> raw value), ``url`` (rendered, values
    percent-encoded), ``ok`` and ``error``; one row per combination, a single
    failed row for an unbound pair.
    """
    # A NULL url has no placeholders, so it gives one combination.
    toks = F.coalesce(F.regexp_extract_all(F.col(url), F.lit(PLACEHOLDER), 1), F.array().cast("array<string>"))
    names = F.array_distinct(toks)
    d = pairs.withColumn("__names", names)
    unbound = F.exists("__names", lambda n: F.coalesce(F.element_at(F.col(values), n), F.lit(None)).isNull())
    d = d.withColumn("__unbound", F.when(F.col(values).isNull(), F.size("__names") > 0).otherwise(unbound))
    combos = F.expr(
        f"aggregate(__names, array(CAST(map() AS map<string,string>)), (cacc, cn) -> "
        f"flatten(transform(cacc, cm -> transform(element_at(`{values}`, cn), cv -> "
        f"map_concat(cm, map(cn, cv))))))"
    )
    d = d.withColumn("__combos", F.when(F.col("__unbound"), F.array(F.lit(None).cast("map<string,string>")))
                     .otherwise(combos))
    d = d.withColumn("bindings", F.explode("__combos"))
    pieces = F.split(F.col(url), PLACEHOLDER_SPLIT, -1)
    rendered = F.aggregate(
        F.sequence(F.lit(0), F.size(toks) - 1), pieces[0],
        lambda acc, i: F.concat(acc, F.lit("/"), percent_encode(F.element_at("bindings", toks[i])), pieces[i + 1]),
    )
    rendered = F.when(F.size(toks) == 0, F.col(url)).otherwise(rendered)
    return d.withColumns({
        "url": F.when(F.col("__unbound"), F.lit(None).cast("string")).otherwise(rendered),
        "ok": ~F.col("__unbound"),
        "error": F.when(F.col("__unbound"), F.lit("unbound")),
        "bindings": F.when(F.col("__unbound"), F.lit(None).cast("map<string,string>")).otherwise(F.col("bindings")),
    }).drop("__names", "__unbound", "__combos")


def parent_values(descriptors: DataFrame, exchanges: DataFrame) -> DataFrame:
    """(exchange_id, values) for exchanges (exchange_id, endpoint_id, body).

    Only ``key_`` specs are evaluated, since no others can be bound.
    """
    keys = F.filter(compiled_spec_array(descriptors), lambda spec: spec["name"].startswith("key_"))
    d = descriptors.select(F.col("id").alias("__did"), keys.alias("specs"))
    j = exchanges.join(d, exchanges.endpoint_id == d.__did, "inner")
    e = evaluate_specs(j)
    return e.select("exchange_id", binding_values(e).alias("values"))


CURSOR = r"\{syncValue::[A-Z]+::[0-9_]+::[^}]*\}"


def extracted(answers: DataFrame) -> DataFrame:
    """Replace ``body`` and ``specs`` by ``vals`` (name -> value text) and ``offers`` (name -> values a child can bind)."""
    evaluated = wide_values(evaluate_specs(answers))
    return evaluated.withColumn("offers", binding_values(evaluated)).drop("body", "specs", "results")


def archive_transport(archive: DataFrame, specs: DataFrame | None = None) -> Callable[[DataFrame], DataFrame]:
    """Answer requests (id, url, after) from recorded exchanges of the same descriptor.

    Adds (sent, exchange_id, status, fetched_at, body).  With ``specs`` (id, specs) every body is read once, where it
    lies, and answers carry the values extracted from it (``vals``, ``offers``) instead, so that no body is shuffled.
    A request with a time ``after`` gets the first exchange of
    its URL fetched at or after it.  A request without one stands for every recorded poll of its URL, so it gets
    each of them.  A cursor token left in the URL matches any value of that query parameter.  Requests without a
    URL are not sent.
    """
    a = archive.select(F.col("endpoint_id").alias("__ep"), F.col("url").alias("__u"), "exchange_id",
                       "status", "fetched_at").dropDuplicates(["exchange_id"])
    if specs is None:
        contents = archive.select(F.col("exchange_id").alias("__x"), "body")
    else:
        spark = archive.sparkSession
        folder = scratch_path(spark, "archive")
        # Descriptors may repeat an id with other specs.
        specs = specs.withColumn("__specs", F.xxhash64("specs"))
        keyed = specs.where(F.size("specs") > 0).dropDuplicates(["id", "__specs"])
        a.write.parquet(f"{folder}/exchanges")
        a = spark.read.parquet(f"{folder}/exchanges")
        read = archive.where(F.col("status") == 200).select(F.col("exchange_id").alias("__x"), F.col("endpoint_id").alias("id"), "body")
        extracted(read.join(F.broadcast(keyed), "id")).withColumnRenamed("id", "__id") \
            .write.parquet(f"{folder}/values")
        contents = spark.read.parquet(f"{folder}/values").dropDuplicates(["__x", "__id", "__specs"])

    def send(requests: DataFrame) -> DataFrame:
        columns = requests.columns
        unsent = requests.where("url IS NULL")
        r = requests.where("url IS NOT NULL").withColumn("__key", F.regexp_replace("url", CURSOR, "*"))
        # Archived URLs of a descriptor with a cursor lose that parameter's value as well.
        marks = requests.select("id", F.regexp_extract("url", r"([?&][^?&=]*=)" + CURSOR, 1).alias("__mark")) \
            .where(F.length("__mark") > 0).distinct()
        at = F.instr(F.col("__u"), F.col("__mark")) + F.length("__mark")
        rest = F.regexp_replace(F.substring(F.col("__u"), at, F.length("__u")), "^[^&#]*", "*")
        known = a.join(marks, F.col("__ep") == F.col("id"), "left").withColumn(
            "__key", F.when(F.instr(F.col("__u"), F.col("__mark")) > 0,
                            F.concat(F.substring(F.col("__u"), F.lit(1), at - 1), rest)).otherwise(F.col("__u"))) \
            .select(F.col("__ep"), F.col("__key").alias("__k"), F.struct(
                "exchange_id", "status", "fetched_at").alias("__answer"))
        every = r.where("after IS NULL").join(
            known, (F.col("id") == F.col("__ep")) & (F.col("__key") == F.col("__k")), "left").select(*columns, "__answer")
        # Newest first, so that the last exchange seen before a request is the first one after it.
        timed = r.where("after IS NOT NULL").select(
            F.col("id").alias("__ep"), F.col("__key").alias("__k"), F.col("after").alias("__t"),
            F.struct(*columns).alias("__r"), F.lit(None).cast(known.schema["__answer"].dataType).alias("__answer"))
        events = timed.unionByName(known.join(
            timed.select("__ep", "__k").distinct(), ["__ep", "__k"], "left_semi").withColumns({
                "__t": F.col("__answer.fetched_at"), "__r": F.lit(None).cast(timed.schema["__r"].dataType)}))
        w = Window.partitionBy("__ep", "__k").orderBy(
            F.col("__t").desc(), F.col("__r").isNotNull(), F.col("__answer.exchange_id").desc()).rowsBetween(
            Window.unboundedPreceding, 0)
        first = events.withColumn("__answer", F.last("__answer", ignorenulls=True).over(w)).where(
            F.col("__r").isNotNull()).select("__r.*", "__answer")
        answered = every.unionByName(first).select(*columns, "__answer.*")
        if specs is None:
            wanted = contents.join(answered.select(F.col("exchange_id").alias("__x")).distinct(), "__x", "left_semi") \
                .dropDuplicates(["__x"])
            sent = answered.join(wanted, F.col("exchange_id") == F.col("__x"), "left").drop("__x")
        else:
            same = (F.col("exchange_id") == F.col("__x")) & (F.col("id") == F.col("__id")) & (F.col("__tag") == F.col("__specs"))
            sent = answered.join(specs.select("id", F.col("__specs").alias("__tag")), "id", "left").join(
                contents, same, "left").drop("__x", "__id", "__tag", "__specs")
        sent = sent.withColumn("sent", F.lit(True))
        return sent.unionByName(unsent.withColumn("sent", F.lit(False)), allowMissingColumns=True)

    return send


def live_answers(descriptors: DataFrame, transport: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Send requests (id, url) over a live transport, with the method, headers and form of their descriptors.

    Adds (sent, exchange_id, status, fetched_at, body), with ``exchange_id`` NULL, so that a crawl reads live and
    recorded answers alike.
    """
    parts = build_requests(descriptors).drop("url")

    def send(requests: DataFrame) -> DataFrame:
        answered = transport(requests.select("id", "url", F.struct("*").alias("request")).join(parts, "id"))
        return answered.select(
            "request.*", (F.col("calls") > 0).alias("sent"), F.lit(None).cast("bigint").alias("exchange_id"), "status",
            F.current_timestamp().alias("fetched_at"), "body")

    return send


def replayed(service: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The live transport with ``service`` (request_id, method, url, form, replies) in the place of the network.

    The row of equal method, URL and form answers, the smallest request_id first; without one the status is 404.
    """
    keyed = service.groupBy(
        F.col("method").alias("__m"), F.col("url").alias("__u"), F.col("form").alias("__f")).agg(
        F.min_by("replies", "request_id").alias("replies"))
    unknown = F.expr("array(named_struct('status', 404, 'body', CAST(NULL AS STRING)))").cast(service.schema["replies"].dataType)
    send = live_transport(replay_sessions())

    def answer(requests: DataFrame) -> DataFrame:
        same = (F.col("http_method") == F.col("__m")) & (F.col("url") == F.col("__u")) & F.col("form").eqNullSafe(F.col("__f"))
        found = requests.join(keyed, same, "left").withColumn(
            "replies", F.when(F.col("__m").isNull(), unknown).otherwise(F.col("replies")))
        return send(found.drop("__m", "__u", "__f"))

    return answer


def key_specs_of_parents(descriptors: DataFrame) -> DataFrame:
    """(id, specs): the ``key_`` specs of descriptors that others name as their parent; no others can be bound."""
    keys = F.filter(compiled_spec_array(descriptors), lambda spec: spec["name"].startswith("key_"))
    return descriptors.select("id", keys.alias("specs")).join(
        children_of(descriptors).select(F.col("parent_id").alias("id")).distinct(), "id", "left_semi")


def crawl(descriptors: DataFrame, send: Callable[[DataFrame], DataFrame], max_levels: int | None = None,
          specs: DataFrame | None = None) -> DataFrame:
    """Crawl every family of enabled descriptors from its roots; one row per request and one per waiting child.

    Columns: level (0 for roots), id, parent_exchange_id, url, bindings, error, sent, exchange_id, status, vals.
    ``max_levels`` bounds the levels below the roots.  ``specs`` (id, specs) says what to extract from answers of
    status 200 into ``vals``, by default only the keys that children bind; a transport that extracts values itself
    must be given the same.

    A child's placeholders take the values of its parent's answer; where the parent has no spec of that name, they
    take the value that its own URL was bound with.  An unbound request, like one without a URL, is listed with
    ``sent`` false.  A child whose parent had no success at a level above the last is listed once with ``sent``
    false and no level.
    """
    spark = descriptors.sparkSession
    d = descriptors.where(enabled())
    specs = key_specs_of_parents(d) if specs is None else specs
    kids = children_of(d)
    requests = d.where(is_root()).select(
        F.lit(0).alias("level"), "id", F.lit(None).cast("bigint").alias("parent_exchange_id"), "url",
        F.lit(None).cast("map<string,string>").alias("bindings"), F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("timestamp").alias("after"))
    folder = scratch_path(spark, "crawl")
    levels = []
    while True:
        done = F.col("status") == 200
        answered = send(requests)
        if "body" in answered.columns:
            answered = extracted(answered.withColumn("body", F.when(done, F.col("body"))).join(specs, "id", "left"))
        found = answered.select(
            *requests.columns, "sent", "exchange_id", "status", "fetched_at",
            F.when(done, F.coalesce("vals", F.create_map().cast("map<string,string>"))).alias("vals"), "offers")
        path = f"{folder}/level-{len(levels)}"
        found.drop("level").write.parquet(path)
        levels.append(spark.read.parquet(path).withColumn("level", F.lit(len(levels))))
        if levels[-1].isEmpty() or (max_levels is not None and len(levels) > max_levels):
            break
        # Two requests may share one recorded exchange, which is a parent only once.
        parents = levels[-1].where(done)
        parents = parents.where("exchange_id IS NULL").union(
            parents.where("exchange_id IS NOT NULL").dropDuplicates(["id", "exchange_id"]))
        own = F.coalesce("offers", F.create_map().cast("map<string,array<string>>"))
        inherited = F.map_filter(F.transform_values(F.coalesce("bindings", F.create_map().cast("map<string,string>")), lambda k, v: F.array(
            v)), lambda k, v: ~F.map_contains_key(own, k))
        pairs = kids.join(parents.select(
            F.col("id").alias("parent_id"), F.col("exchange_id").alias("parent_exchange_id"),
            F.when(F.col("exchange_id").isNotNull(), F.col("fetched_at")).alias("after"), F.map_concat(own, inherited).alias("values")), "parent_id")
        requests = bind(pairs).select(F.lit(len(levels)).alias("level"), F.col("child_id").alias("id"), *requests.columns[2:])
    rows = reduce(DataFrame.unionByName, levels)
    fetched = rows.where(F.col("status") == 200) if max_levels is None else rows.where(
        (F.col("status") == 200) & (F.col("level") < max_levels))
    waiting = kids.join(fetched.select(F.col("id").alias("parent_id")).distinct(), "parent_id", "left_anti").select(
        F.col("child_id").alias("id"), F.lit(False).alias("sent"))
    return rows.unionByName(waiting, allowMissingColumns=True).select(
        "level", "id", "parent_exchange_id", "url", "bindings", "error", "sent", "exchange_id", "status", "vals")
