"""Redaction jobs over a mail archive folder.

Each function takes ``(spark, folder)`` and returns a DataFrame; see the
README for what each one is for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masking import mask_many_ranges, mask_surfaces, newly_masked
from ..functions.search import find_matches
from ..functions.spans import BLOCK, let
from ..operators import detect, recognize, redaction, rules, stats
from ..session import scratch_path, stored, written
from ..sources import mail as mail_source
from ..sources import output
from ..sources.keyed_table import KeyedTable
from .archive import ALL_CATEGORIES, Archive, expand_policy


def ingest_mail_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the tables ``documents`` and ``rejects`` to a new folder; return the documents.

    Without a ``target`` the folder lies in the shared folder; an empty
    listing writes nothing.
    """
    archive = Archive(spark, folder)
    docs = archive.docs.select(*mail_source.DOCUMENT_COLUMNS)
    if archive.mail.isEmpty():
        return docs
    target = target or scratch_path(spark, "ingested")
    written(mail_source.quarantine_unreadable_files(archive.mail), f"{target}/rejects")
    return written(docs, f"{target}/documents")


def quarantine_unreadable_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the rejects table to the new folder ``target`` and return it."""
    rejects = mail_source.quarantine_unreadable_files(Archive(spark, folder).mail)
    return written(rejects, target or scratch_path(spark, "rejects"))


def upsert_latest_versions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the listing into the table of newest versions in ``target``, by default a new one."""
    table = KeyedTable(spark, target or scratch_path(spark, "latest-versions"), "path")
    return mail_source.upsert_into(table, Archive(spark, folder).mail)


def output_file_names(spark: SparkSession, folder: str) -> DataFrame:
    return output.output_file_names(Archive(spark, folder).mail)


def output_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return output.output_name_collisions(Archive(spark, folder).mail)


def expand_policy_names_phones(spark: SparkSession, folder: str) -> DataFrame:
    return expand_policy(Archive(spark, folder).table("policy"), ["names", "phones"])


def detect_phones(spark: SparkSession, folder: str) -> DataFrame:
    return detect.detect_phones(Archive(spark, folder).docs)


def detect_dates(spark: SparkSession, folder: str) -> DataFrame:
    return detect.detect_dates(Archive(spark, folder).docs)


def detect_informal_dates(spark: SparkSession, folder: str) -> DataFrame:
    return detect.detect_informal_dates(Archive(spark, folder).docs)


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    docs = Archive(spark, folder).docs
    matches = detect.explode_matches(docs, detect.builtin_rule_matches(F.col("text")))
    return matches.groupBy("rule").agg(
        F.count("*").alias("n_matches"),
        F.count_distinct("doc_id").alias("n_files"),
        F.count_distinct("surface").alias("n_distinct_surfaces"),
    )


def phone_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return detect.phone_near_misses(Archive(spark, folder).docs)


def resolve_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return redaction.explode_spans(Archive(spark, folder).resolved())


def select_policy_detections(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    chosen = arc.resolved().withColumn("selected", redaction.select_labels(F.col("spans"), arc.labels(["names", "address"])))
    return redaction.explode_spans(chosen, "selected")


def _pass_one(arc: Archive, categories=ALL_CATEGORIES) -> DataFrame:
    return redaction.entity_pass(arc.resolved(), arc.labels(categories))


def entity_pass(spark: SparkSession, folder: str) -> DataFrame:
    p1 = _pass_one(Archive(spark, folder))
    return p1.select("doc_id", F.col("pass1").alias("redacted"), F.size("selected").cast("bigint").alias("n_selected"))


def entity_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.entity_stats(_pass_one(Archive(spark, folder)))


def token_pass(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    p2 = redaction.token_pass(_pass_one(arc), arc.token_tags, arc.labels())
    return p2.select("doc_id", F.col("pass2").alias("redacted"))


def token_stats(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    tagged = redaction.attach(
        arc.docs.select("doc_id"),
        redaction.group_tags(arc.token_tags, [lab for lab in arc.labels() if lab[:2] in ("B-", "I-")]),
        "tags",
        redaction.TAG_TYPE,
    )
    return stats.token_stats(tagged)


def name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return recognize.name_candidates(Archive(spark, folder).docs)


def confirm_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    return recognize.confirm_name_candidates(recognize.name_candidates(arc.docs), arc.gazetteer, redaction.PERSON_LABELS)


def name_recovery_pass(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    return arc.redacted().select("doc_id", "redacted")


def recognize_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    return recognize.recognize_gazetteer(arc.docs, arc.gazetteer)


def tag_tokens_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    return recognize.tag_tokens_lexicon(arc.docs, arc.gazetteer)


def match_token_rules(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    compiled = rules.TokenRules.from_dataframe(arc.table("token_rules"))
    return rules.match_token_rules(arc.docs, compiled)


def redact_with_token_rules(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    compiled = rules.TokenRules.from_dataframe(arc.table("token_rules"))
    resolved = redaction.resolve_overlaps(arc.docs, arc.detections, rule_spans=compiled.matches(F.col("text")))
    p1 = redaction.entity_pass(resolved, arc.labels())
    return p1.select("doc_id", F.col("pass1").alias("redacted"), F.size("selected").cast("bigint").alias("n_selected"))


def _single_category(spark: SparkSession, folder: str, category: str, count_name: str) -> DataFrame:
    arc = Archive(spark, folder)
    p1 = redaction.entity_pass(arc.resolved(), arc.labels([category]))
    return p1.select("doc_id", F.col("pass1").alias("redacted"), F.size("selected").cast("bigint").alias(count_name))


def redact_phones_mail(spark: SparkSession, folder: str) -> DataFrame:
    return _single_category(spark, folder, "phones", "n_phones")


def redact_dates_mail(spark: SparkSession, folder: str) -> DataFrame:
    return _single_category(spark, folder, "dates", "n_dates")


def redact_addresses_mail(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    red = arc.redacted(["address"])
    return red.select(
        "doc_id",
        "redacted",
        F.size("selected").cast("bigint").alias("n_places"),
        F.size(F.array_distinct("tags")).cast("bigint").alias("n_loc_tags"),
    )


def redact_names_mail(spark: SparkSession, folder: str) -> DataFrame:
    red = Archive(spark, folder).redacted(["names"])
    return red.select("doc_id", "redacted", F.size("selected").cast("bigint").alias("n_persons"))


def redact_mail_archive(
    spark: SparkSession, folder: str, target: str | None = None, categories: Iterable[str] = ALL_CATEGORIES
) -> DataFrame:
    """Redact the newest version of each path and write all that a run leaves behind.

    ``target`` is a new folder, by default one in the shared folder.  It gets
    ``files`` with one censored file per path, ``reports`` with all stats
    reports and ``rejects`` with the files that cannot be read.  Two paths
    with one output name stop the run before anything is written there.
    """
    target = target or scratch_path(spark, "redacted-archive")
    arc = Archive(spark, folder)
    rows = stored(arc.archive_output(categories).select("output_path", "doc_id", "redacted", "report"), "redacted-rows")
    output.check_collisions(rows)
    mail_source.quarantine_unreadable_files(arc.mail).write.parquet(f"{target}/rejects")
    output.write_files(rows, f"{target}/files")
    output.write_reports(rows, f"{target}/reports")
    return rows


def stats_report(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    red = redaction.token_pass(_pass_one(arc), arc.token_tags, arc.labels())
    return red.select(
        "doc_id",
        stats.report(output.output_path(F.col("path")), F.col("selected"), F.col("tags")).alias("report"),
    )


def document_stats_map(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    red = redaction.token_pass(_pass_one(arc), arc.token_tags, arc.labels())
    counts = stats.stats_map(F.col("selected"), F.col("tags"))
    return red.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts", F.aggregate(F.map_values("counts"), F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_total")
    )


def write_stats_reports(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    arc = Archive(spark, folder)
    p1 = redaction.entity_pass(arc.resolved(), arc.labels(["dates", "phones"]))
    rows = p1.withColumn("tags", F.array().cast(redaction.TAG_TYPE)).select(
        "doc_id", stats.report(output.output_path(F.col("path")), F.col("selected"), F.col("tags")).alias("report")
    )
    rows = stored(rows, "reports")
    output.write_reports(rows, destination or scratch_path(spark, "stats-reports"))
    return rows


def chunk_long_documents(spark: SparkSession, folder: str) -> DataFrame:
    return recognize.chunk_texts(Archive(spark, folder).docs, 2000, 200)


def mask_range(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    triples = arc.annotations.select("doc_id", "span_start", "span_end").distinct()
    joined = arc.docs.select("doc_id", "text").join(triples, "doc_id")
    one = F.array(F.struct(F.col("span_start").alias("start"), F.col("span_end").alias("end")))
    return joined.select("doc_id", "span_start", "span_end", mask_many_ranges(F.col("text"), one).alias("masked"))


def _gazetteer_spans(arc: Archive, labels: set[str] | None = None) -> DataFrame:
    found = arc.docs.withColumn("found", arc.gazetteer.find(F.col("text"), recognize.RECOGNISER_KINDS))
    if labels is not None:
        found = found.withColumn("found", F.filter("found", lambda s: s["label"].isin(*sorted(labels))))
    return found


def mask_spans_exact(spark: SparkSession, folder: str) -> DataFrame:
    found = _gazetteer_spans(Archive(spark, folder))
    red = found.withColumn("redacted", mask_many_ranges(F.col("text"), F.col("found")))
    return red.select("doc_id", "redacted", newly_masked_positions(F.col("text"), F.col("found")).alias("n_masked"))


def newly_masked_positions(text, spans):
    """Number of positions covered by ``spans`` (clamped, union)."""
    return let(F.length(text), lambda n: detect.covered_length(spans, F.lit(0), n)).cast("bigint")


def mask_surfaces_document_order(spark: SparkSession, folder: str) -> DataFrame:
    found = _gazetteer_spans(Archive(spark, folder), {"PERSON", "GPE", "FAC"})
    ordered = F.transform(
        F.sort_array(F.transform("found", lambda s: F.struct(s["start"], (s["start"] - s["end"]).alias("neg"), s["label"], s["phrase"]))),
        lambda s: s["phrase"],
    )
    red = found.withColumn("redacted", mask_surfaces(F.col("text"), ordered))
    return red.select("doc_id", "redacted", newly_masked(F.col("text"), F.col("redacted")).cast("bigint").alias("n_masked"))


def longest_first(found) -> F.Column:
    """Distinct phrases by length descending, then first start, then phrase."""
    keyed = F.transform(found, lambda s: F.struct((-F.length(s["phrase"])).alias("neg"), s["start"].alias("start"), s["phrase"].alias("phrase")))
    firsts = F.array_distinct(F.transform(F.sort_array(keyed), lambda s: s["phrase"]))
    return firsts


def mask_surfaces_longest_first(spark: SparkSession, folder: str) -> DataFrame:
    found = _gazetteer_spans(Archive(spark, folder), {"PERSON", "GPE", "FAC"})
    red = found.withColumn("redacted", mask_surfaces(F.col("text"), longest_first(F.col("found"))))
    return red.select("doc_id", "redacted", newly_masked(F.col("text"), F.col("redacted")).cast("bigint").alias("n_masked"))


def mask_gold_spans(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    gold = redaction.group_model_spans(arc.annotations.select("doc_id", "span_start", "span_end", "label"))
    joined = arc.docs.select("doc_id", "text").join(gold, "doc_id")
    red = joined.withColumn("redacted", mask_many_ranges(F.col("text"), F.col("dets")))
    return red.select("doc_id", "redacted", newly_masked_positions(F.col("text"), F.col("dets")).alias("n_gold_chars"))


def preexisting_blocks(spark: SparkSession, folder: str) -> DataFrame:
    docs = Archive(spark, folder).docs
    return docs.select("doc_id", F.explode(find_matches(F.col("text"), f"{BLOCK}+")).alias("b")).select(
        "doc_id", F.col("b.start").alias("span_start"), F.col("b.end").alias("span_end")
    )


def masked_share_per_document(spark: SparkSession, folder: str) -> DataFrame:
    out = Archive(spark, folder).archive_output()
    return _share(out)


def _share(out: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    n = F.length("text").cast("bigint")
    masked = newly_masked(F.col("text"), F.col("redacted")).cast("bigint")
    return out.select(
        "doc_id",
        *keep,
        n.alias("n_chars"),
        masked.alias("n_masked"),
        F.when(n > 0, masked / n).alias("share"),
    )


def masked_share_by_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    out = Archive(spark, folder).archive_output()
    agg = _share(out, ["mailbox"]).groupBy("mailbox").agg(
        F.count("*").alias("n_files"), F.sum("n_chars").alias("n_chars"), F.sum("n_masked").alias("n_masked")
    )
    return agg.withColumn("share", F.when(F.col("n_chars") > 0, F.col("n_masked") / F.col("n_chars")))


def redaction_invariants_check(spark: SparkSession, folder: str) -> DataFrame:
    arc = Archive(spark, folder)
    out = arc.archive_output().select("doc_id", "redacted")
    expected = arc.latest_docs.select("doc_id", "text")
    both = expected.join(out, "doc_id", "left")
    same_len = F.length("text") == F.length("redacted")
    # Masking the text wherever the output holds blocks must give the output.
    only_blocks = mask_many_ranges(F.col("text"), find_matches(F.col("redacted"), f"{BLOCK}+")) == F.col("redacted")
    problem = (
        F.when(F.col("redacted").isNull(), F.lit("missing"))
        .when(~same_len, F.lit("length"))
        .when(~only_blocks, F.lit("character"))
    )
    return both.select("doc_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    out = Archive(spark, folder).archive_output()
    return out.where(F.col("redacted") == F.col("text")).select("doc_id", "path", "n_chars")


def iterate_name_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat pass three on its own output until no document changes.

    Each round works only on documents the previous round changed; the
    state is stored every round, so each is computed once.
    """
    arc = Archive(spark, folder)
    labels = arc.labels()
    p2 = redaction.token_pass(_pass_one(arc), arc.token_tags, labels)
    state = p2.select("doc_id", F.col("pass2").alias("text"), F.lit(0).alias("rounds"), F.lit(True).alias("active"))
    state = stored(state, "name-recovery")
    while True:
        moving = state.where("active")
        stepped = redaction.name_recovery_pass(moving, arc.gazetteer, labels, source="text", target="next")
        changed = F.col("next") != F.col("text")
        updated = stepped.select(
            "doc_id",
            F.col("next").alias("text"),
            (F.col("rounds") + changed.cast("int")).alias("rounds"),
            changed.alias("active"),
        )
        state = stored(state.where(~F.col("active")).unionByName(updated), "name-recovery")
        if state.where("active").limit(1).count() == 0:
            break
    return state.select("doc_id", F.col("text").alias("redacted"), F.col("rounds").cast("int").alias("rounds"))
