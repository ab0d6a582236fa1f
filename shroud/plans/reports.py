"""Reports over an archive's detections and redactions.

Aggregations group by mailbox, label, surface or month.  One mailbox may
hold a large share of all files, so every aggregation here is a partial
(map-side) aggregate that merges small per-task states, and per-mailbox
top-k or sessions are computed in two levels over a salted key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import redaction, stats
from ..operators.recognize import RECOGNISER_KINDS, clean_gazetteer
from ..session import stored, utc_day
from ..sources import mail as mail_source
from .archive import ALL_CATEGORIES, Archive

SALT_BUCKETS = 64


def _selected(arc: Archive, categories=ALL_CATEGORIES) -> DataFrame:
    chosen = arc.resolved().withColumn("selected", redaction.select_labels(F.col("spans"), arc.labels(categories)))
    return chosen


def _selected_persons(arc: Archive) -> DataFrame:
    return redaction.explode_spans(_selected(arc), "selected", ["mailbox"]).where(F.col("label") == "PERSON")


def pii_counts_by_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    chosen = _selected(arc)
    per_doc = stats.entity_stats(chosen, ["mailbox"])
    counts = per_doc.groupBy("mailbox", "label").agg(
        F.sum("n").alias("n_detections"), F.count_distinct("doc_id").alias("n_files")
    )
    totals = mail_source.readable_ids(arc.mail, ["mailbox"]).groupBy("mailbox").agg(F.count("*").alias("n_files_total"))
    return counts.join(totals, "mailbox")


def top_person_surfaces(spark: SparkSession, folder: str) -> DataFrame:
    spans = _selected_persons(Archive(spark, folder))
    per = spans.groupBy("surface").agg(F.count_distinct("doc_id").alias("n_files"), F.count("*").alias("n_spans"))
    ranked = per.orderBy(F.desc("n_files"), F.desc("n_spans"), F.asc("surface")).limit(20)
    w = Window.orderBy(F.desc("n_files"), F.desc("n_spans"), F.asc("surface"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "surface", "n_files", "n_spans")


def names_across_mailboxes(spark: SparkSession, folder: str) -> DataFrame:
    spans = _selected_persons(Archive(spark, folder))
    per = spans.groupBy("surface").agg(
        F.count_distinct("mailbox").alias("n_mailboxes"),
        F.count_distinct("doc_id").alias("n_files"),
        F.sort_array(F.collect_set("mailbox")).alias("mailboxes"),
    )
    return per.where(F.col("n_mailboxes") >= 5)


def label_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    per_doc = stats.entity_stats(_selected(arc), ["modified_at"])
    month = F.trunc(utc_day(F.col("modified_at")), "month")
    return per_doc.groupBy(month.alias("month"), "label").agg(
        F.sum("n").alias("n_detections"), F.count_distinct("doc_id").alias("n_files")
    )


def gazetteer_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    entries = clean_gazetteer(arc.table("gazetteer")).where(F.col("kind").isin(*sorted(RECOGNISER_KINDS)))
    entries = entries.select("phrase", "label").distinct()
    found = arc.docs.select("doc_id", F.explode(arc.gazetteer.find(F.col("text"), RECOGNISER_KINDS)).alias("m"))
    hits = found.groupBy(F.col("m.phrase").alias("phrase"), F.col("m.label").alias("label")).agg(
        F.count_distinct("doc_id").alias("n_files"), F.count("*").alias("n_occurrences")
    )
    joined = entries.join(hits, ["phrase", "label"], "left")
    return joined.select(
        "phrase",
        "label",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_occurrences", F.lit(0)).cast("bigint").alias("n_occurrences"),
    )


def detection_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    dets = Archive(spark, folder).detections.distinct()
    return dets.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("score").isNull()).alias("n_null_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"),
    )


DETECTION_SCORE_PROFILE_SQL = """
SELECT label, count(*) AS n_rows, count(*) FILTER (WHERE score IS NULL) AS n_null_score,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS avg_score
FROM (SELECT DISTINCT * FROM detections) d
GROUP BY label
"""


def late_arrivals_by_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    mail = Archive(spark, folder).mail.select("doc_id", "mailbox", "modified_at", "arrived_at").dropDuplicates(["doc_id"])
    delay = F.unix_micros("arrived_at") - F.unix_micros("modified_at")
    return mail.groupBy("mailbox").agg(
        F.count("*").alias("n_files"),
        F.count_if(delay > F.lit(24 * 3600 * 1_000_000)).alias("n_late"),
        F.max(delay / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
    )


LATE_ARRIVALS_BY_MAILBOX_SQL = """
SELECT mailbox, count(*) AS n_files,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(modified_at) > 86400000000) AS n_late,
       max((epoch_us(arrived_at) - epoch_us(modified_at)) / 3600000000.0) AS max_delay_hours
FROM (SELECT DISTINCT doc_id, mailbox, modified_at, arrived_at FROM mail_files) m
GROUP BY mailbox
"""


def approx_distinct_names_per_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct person names per mailbox.

    Names are first made distinct and then counted, so a large mailbox is
    spread over all tasks and the count is exact at every size.
    """
    names = _selected_persons(Archive(spark, folder)).select("mailbox", "surface").distinct()
    return names.groupBy("mailbox").agg(F.count("surface").alias("approx_distinct"))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    docs = Archive(spark, folder).docs
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], 10_000)
    return docs.groupBy("mailbox").agg(q.alias("q")).select(
        "mailbox", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def sample_files_for_review(spark: SparkSession, folder: str, seed: int = 7, per_mailbox: int = 20) -> DataFrame:
    """Up to ``per_mailbox`` latest readable files per mailbox, chosen by seed.

    Each file gets a pseudo-random key from a hash of (seed, doc_id); the
    files with the smallest keys are chosen, which gives every file the same
    chance.  The top-k runs first within (mailbox, salt) groups and then per
    mailbox over at most SALT_BUCKETS * k rows, so a huge mailbox never
    lands whole in one task.
    """
    latest = Archive(spark, folder).latest_docs.select("mailbox", "doc_id", "path")
    keyed = latest.withColumn("key", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALT_BUCKETS))
    )
    first = keyed.withColumn("r", F.row_number().over(Window.partitionBy("mailbox", "salt").orderBy("key", "doc_id")))
    second = first.where(F.col("r") <= per_mailbox).withColumn(
        "r2", F.row_number().over(Window.partitionBy("mailbox").orderBy("key", "doc_id"))
    )
    return second.where(F.col("r2") <= per_mailbox).select("mailbox", "doc_id", "path")


def link_name_variants(spark: SparkSession, folder: str, enumerate_up_to: int = 10) -> DataFrame:
    """Connected components of person-name surfaces linked by word containment.

    Surface A links to B when A's words (runs of two or more letters) are a
    non-empty subset of B's.  Links come from an exact set-containment join:
    every word set of at most ``enumerate_up_to`` words lists its
    subsets, and A joins where its sorted word set equals one of them, so no
    candidate pair is generated that is not a link.  Longer surfaces are
    matched through a shared first word and a subset test instead.
    Components come from min-label propagation until nothing changes, with
    lineage cut by a checkpoint in the cluster's checkpoint folder each round.
    """
    from ..session import checkpoint_root

    checkpoint_root(spark)
    arc = Archive(spark, folder)
    surfaces = stored(
        redaction.explode_spans(_selected(arc), "selected")
        .where(F.col("label") == "PERSON")
        .select("surface")
        .distinct()
        .withColumn("words", F.array_sort(F.array_distinct(F.regexp_extract_all("surface", F.lit(r"\p{L}{2,}"), 0)))),
        "name-surfaces",
    )
    # Surfaces with equal words link to one of them, which stands for their word set.
    worded = surfaces.where(F.size("words") > 0)
    linkable = worded.groupBy("words").agg(F.min("surface").alias("surface")).checkpoint()
    alike = worded.join(linkable.withColumnRenamed("surface", "b"), "words").where(F.col("surface") != F.col("b"))
    a = linkable.select(F.col("surface").alias("a"), F.col("words").alias("key"))

    def subsets(words):
        k = F.size(words)
        masks = F.sequence(F.lit(1), F.pow(F.lit(2), k).cast("int") - 1)

        def bit(m, i):
            return F.pmod((m / F.pow(F.lit(2), i)).cast("long"), F.lit(2)) == 1

        return F.transform(masks, lambda m: F.filter(words, lambda w, i: bit(m, i)))

    small = linkable.where(F.size("words") <= enumerate_up_to).select(
        F.col("surface").alias("b"), F.explode(subsets(F.col("words"))).alias("key")
    )
    small_edges = a.join(small, "key").where(F.col("a") != F.col("b")).select("a", "b")
    big = linkable.where(F.size("words") > enumerate_up_to).select(
        F.col("surface").alias("b"), F.col("words").alias("wb"), F.explode("words").alias("word")
    )
    big_edges = (
        a.withColumn("word", F.get(F.col("key"), 0))
        .join(big, "word")
        .where((F.col("a") != F.col("b")) & (F.size(F.array_except("key", "wb")) == 0))
        .select("a", "b")
    )
    links = small_edges.unionByName(big_edges).unionByName(alike.select(F.col("surface").alias("a"), "b"))
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = surfaces.select(F.col("surface").alias("node"), F.col("surface").alias("group_id")).checkpoint()
    while True:
        incoming = edges.join(labels, edges["a"] == labels["node"]).select(F.col("b").alias("node"), "group_id")
        updated = labels.unionByName(incoming).groupBy("node").agg(F.min("group_id").alias("group_id")).checkpoint()
        changed = (
            updated.join(labels.withColumnRenamed("group_id", "old"), "node")
            .where(F.col("group_id") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("node").alias("surface"), "group_id", "group_size")
