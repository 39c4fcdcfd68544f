"""Crawl jobs: children bound from parent responses, level by level."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.operators import crawl as cr
from pollwright.operators import incremental as inc
from pollwright.operators import records as rec
from pollwright.operators.descriptors import enabled
from pollwright.operators.extract import evaluate_specs
from pollwright.functions.specs import compiled_spec_array
from pollwright.operators.hierarchy import walk
from pollwright.plans.polling import TICK_MS
from pollwright.session import configure, scratch_path
from pollwright.sources.tables import endpoints, poll_state, responses, table

DRY_RUN_LEVELS = 5
CRAWL_LEVELS = 3


def _parent_exchanges(spark, folder, d):
    par = d.where(enabled()).select(F.col("id").alias("pid"))
    r = responses(spark, folder).where(F.col("status") == 200).select("endpoint_id", "exchange_id")
    r = r.join(par, r.endpoint_id == par.pid, "left_semi")
    return r.dropDuplicates(["exchange_id"])


def join_children(spark: SparkSession, folder: str) -> DataFrame:
    """Each enabled child paired with every successful exchange of its
    enabled parent; children without one pass through waiting."""
    configure(spark)
    d = endpoints(spark, folder)
    j = cr.join_children(cr.children_of(d), _parent_exchanges(spark, folder, d))
    return j.select("child_id", "parent_id", "parent_exchange_id", "waiting")


def bind_url_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Child requests with URL placeholders filled from parent values."""
    configure(spark)
    d = endpoints(spark, folder)
    kids = cr.children_of(d)
    pex = _parent_exchanges(spark, folder, d)
    pairs = cr.join_children(kids, pex).where(~F.col("waiting"))
    bodies = responses(spark, folder).where(F.col("status") == 200) \
        .select("exchange_id", "endpoint_id", "body").join(
            pairs.select(F.col("parent_exchange_id").alias("exchange_id")).distinct(), "exchange_id", "left_semi") \
        .dropDuplicates(["exchange_id"])
    vals = cr.parent_values(d, bodies)
    pairs = pairs.join(vals, pairs.parent_exchange_id == vals.exchange_id, "left").drop("exchange_id")
    b = cr.bind(pairs)
    return b.select("child_id", "parent_exchange_id", "url", "bindings", "ok", "error")


def _from_archive(spark, folder, d):
    """The recorded exchanges of the enabled descriptors in ``d``, with the keys that children bind."""
    d = d.where(enabled())
    recorded = responses(spark, folder).join(F.broadcast(d.select(F.col("id").alias("endpoint_id")).distinct()), "endpoint_id", "left_semi")
    return cr.archive_transport(recorded, cr.key_specs_of_parents(d))


def crawl_requests(spark: SparkSession, folder: str, max_levels: int | None = None) -> DataFrame:
    """Every request of a crawl from all enabled roots, answered from the
    archive, at every level until no child is left to fetch, and every child
    left waiting."""
    configure(spark)
    d = endpoints(spark, folder)
    return cr.crawl(d, _from_archive(spark, folder, d), max_levels)


def dry_run_target(d: DataFrame) -> str | None:
    """Default descriptor for a dry run: the deepest rooted descriptor."""
    ends = walk(d.select("id", "metaref")).ends.where(F.col("status") == "rooted")
    row = ends.orderBy(F.col("depth").desc(), F.col("id")).select("id").first()
    return row.id if row else None


def descriptor_dry_run(spark: SparkSession, folder: str, target: str | None = None,
                       levels: int = DRY_RUN_LEVELS) -> DataFrame:
    """Crawl one descriptor's ancestor chain against recorded exchanges for
    ``levels`` levels, skipping due times, cursors and state writes."""
    configure(spark)
    d = endpoints(spark, folder)
    target = target or dry_run_target(d)
    w = walk(d.select("id", "metaref"))
    chain = w.ancestors.where(F.col("id") == target).select(F.col("ancestor").alias("id")) \
        .unionByName(d.where(F.col("id") == target).select("id"))
    dd = d.join(chain, "id", "left_semi")
    return cr.crawl(dd, _from_archive(spark, folder, dd), levels)


def nested_crawl_tick(spark: SparkSession, folder: str, now_ms: int = TICK_MS,
                      out_dir: str | None = None, skip_statuses: tuple[int, ...] = ()) -> DataFrame:
    """One tick of the incremental crawl: attach state, keep due enabled
    descriptors, render cursors, crawl all levels against the archive, land
    records and commit the new state.  Returns the landed records; the new
    state version is written under ``out_dir`` (default: a new folder under
    the checkpoint folder) only after the records were written."""
    configure(spark)
    base = endpoints(spark, folder)
    state = poll_state(spark, folder)
    withs = inc.attach_state(base, state)
    ran = inc.ran_this_tick(withs, now_ms)
    tick_d = ran.withColumn("url", F.col("rendered_url")).drop(
        "rendered_url", "executeTime", "syncValue", "next_value", "ok", "failed",
        *[c for c in ran.columns if c.startswith("__")])
    rows = cr.crawl(tick_d.drop("sync_value"), _from_archive(spark, folder, tick_d))
    # Records of the exchanges fetched this tick.  Only bodies of descriptors that name records leave their tasks.
    rx = rows.where(F.col("status") == 200).select(F.col("id").alias("endpoint_id"), "exchange_id").distinct()
    dd = base.select("id", "output", compiled_spec_array(base).alias("specs"))
    dd = dd.withColumn("specs", F.slice(F.filter("specs", lambda s: s["name"] == "key_records"), -1, 1)) \
        .where(F.size("specs") > 0)
    naming = rx.select("endpoint_id").distinct().join(dd, F.col("endpoint_id") == F.col("id"), "left_semi")
    bodies = responses(spark, folder).where(F.col("status") == 200).select(
        "exchange_id", "endpoint_id", "body", "fetched_at").join(F.broadcast(naming), "endpoint_id", "left_semi") \
        .join(rx, ["exchange_id", "endpoint_id"], "left_semi").dropDuplicates(["exchange_id"])
    e = evaluate_specs(bodies.join(dd, bodies.endpoint_id == dd.id, "inner")).withColumn("r", F.col("results")[0])
    e = e.select("exchange_id", "fetched_at", "output", F.col("r.kind").alias("rec_kind"),
                 F.when(F.col("r.kind") == "object", F.expr(
                     "element_at(from_json(concat('[', r.text, ']'), 'array<string>'), 1)"))
                 .otherwise(F.col("r.text")).alias("rec_text"),
                 F.col("r.match_kinds").alias("rec_mkinds"), F.col("r.match_texts").alias("rec_mtexts"))
    records = rec.explode_records(e, ["exchange_id", "fetched_at"])
    out_dir = out_dir or scratch_path(spark, "crawl-tick")
    records.write.mode("errorifexists").partitionBy("pday").parquet(os.path.join(out_dir, "records"))
    held = held_back(base, rows, skip_statuses)
    commit = inc.commit_state(state, tick_d.join(held, "id", "left_anti").select("id", "sync_value"), now_ms)
    commit.write.mode("errorifexists").parquet(os.path.join(out_dir, "state"))
    return spark.read.schema(records.schema).parquet(os.path.join(out_dir, "records"))


def held_back(descriptors: DataFrame, rows: DataFrame, skip_statuses: tuple[int, ...] = ()) -> DataFrame:
    """Ids whose cursor must not move: a request of their own or of a
    descendant was sent and failed, or they could not be requested, since a
    key was unbound or their parent had no success.  A parent that answered
    with an empty list has been fetched.  A status in ``skip_statuses`` does
    not count as a failure, so that a lasting one lets the cursor pass."""
    failed = F.col("status").isNull() | ~F.col("status").isin(200, *skip_statuses)
    bad = rows.where(F.col("sent") & failed).select("id").distinct()
    unsent = rows.where(~F.col("sent")).select("id")
    anc = walk(descriptors.select("id", "metaref")).ancestors
    up = bad.join(anc, "id").select(F.col("ancestor").alias("id"))
    return bad.unionByName(up).unionByName(unsent).distinct()


def live_nested_crawl(spark: SparkSession, folder: str, now_ms: int = TICK_MS, levels: int = CRAWL_LEVELS) -> DataFrame:
    """Crawl all enabled descriptors over the live transport, ``levels`` levels below the roots, with the services'
    answers taken from the table of replies: every request with its extracted values, and every waiting child."""
    configure(spark)
    d = inc.render_cursor(inc.attach_state(endpoints(spark, folder), poll_state(spark, folder)), now_ms)
    d = d.withColumn("url", F.col("rendered_url"))
    send = cr.live_answers(d, cr.replayed(table(spark, folder, "service_replies")))
    rows = cr.crawl(d, send, levels, d.select("id", compiled_spec_array(d).alias("specs")))
    return rows.select("id", "level", "url", "sent", "status", F.coalesce(F.col("status") == 200, F.lit(False)).alias("request_done"), "vals")
