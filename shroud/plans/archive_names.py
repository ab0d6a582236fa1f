"""Names treated alike across the whole archive: masked everywhere, or replaced by pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.masking import count_blocks, mask_many_ranges, replace_ranges
from ..functions.spans import find_all
from ..operators import phrases, redaction
from ..session import scratch_path, stored, written
from ..sources import mail as mail_source
from .archive import Archive

TWO_WORDS = r"\p{L}[^\p{L}]+\p{L}"


def persons(spans: Column) -> Column:
    """Distinct texts of the spans that are labelled as persons."""
    return F.array_distinct(F.transform(F.filter(spans, lambda s: s["label"] == "PERSON"), lambda s: s["surface"]))


def mask_names_archive_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Mask every full name that any file reveals wherever the archive holds it.

    A recogniser that finds "Ada Quill" in one mail may miss it in the next.
    Single words are left alone, since a name such as "Will" is also a word.
    Returns ``doc_id``, ``redacted`` and ``n_added``, the positions masked
    beyond the usual redaction, for the newest version of each path.
    """
    arc = Archive(spark, folder)
    done = arc.redacted().select("doc_id", "text", "redacted", persons(F.col("selected")).alias("persons"))
    done = stored(done, "redacted-versions")
    names = done.select(F.explode("persons").alias("phrase")).distinct().where(F.col("phrase").rlike(TWO_WORDS))
    newest = done.join(mail_source.latest_readable_ids(arc.mail).select("doc_id"), "doc_id", "left_semi")
    found = newest.join(phrases.find_phrases(newest, names), "doc_id", "left")
    masked = F.when(F.col("found").isNull(), F.col("redacted")).otherwise(mask_many_ranges(F.col("redacted"), F.col("found")))
    found = found.select("doc_id", "redacted", masked.alias("masked"))
    added = (count_blocks(F.col("masked")) - count_blocks(F.col("redacted"))).cast("bigint")
    return found.select("doc_id", F.col("masked").alias("redacted"), added.alias("n_added"))


def numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    """Number the rows from 1 in the order of a column, without bringing them into one task.

    Rows are sorted across partitions and numbered within each; only the
    partitions' sizes are added up on one machine.
    """
    df = stored(df.orderBy(order).withColumn("_id", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_id", 33)
    total, starts = 0, []
    for row in df.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((row["part"], total))
        total += row["count"]
    before = df.sparkSession.createDataFrame(starts, "_part long, _before long")
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return df.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(name, place).drop("_id", "_part", "_before")


def meant_persons(names: Column) -> Column:
    """For each name of a file, the words of the person it means: ``name``, ``person``.

    A short name such as "Quill" means the person with the full name of the
    file that holds its words, if there is only one such person.
    """
    words = lambda n: F.array_sort(F.array_distinct(F.regexp_extract_all(n, F.lit(r"\p{L}{2,}"), 0)))
    own = F.transform(names, lambda n: F.struct(n.alias("name"), F.when(F.size(words(n)) > 0, words(n)).otherwise(F.array(n)).alias("words")))
    holds = lambda a, b: F.size(F.array_except(b, a)) == 0

    def with_words(all_: Column) -> Column:
        sets = F.array_distinct(F.transform(all_, lambda n: n["words"]))

        def with_sets(every: Column) -> Column:
            full = F.filter(every, lambda a: ~F.exists(every, lambda b: (F.size(b) > F.size(a)) & holds(b, a)))

            def with_full(whole: Column) -> Column:
                def person(n: Column) -> Column:
                    fits = F.filter(whole, lambda f: holds(f, n["words"]))
                    return F.struct(n["name"].alias("name"), F.array_join(F.when(F.size(fits) == 1, F.get(fits, 0)).otherwise(n["words"]), " ").alias("person"))

                return F.transform(all_, person)

            return F.get(F.transform(F.array(full), with_full), 0)

        return F.get(F.transform(F.array(sets), with_sets), 0)

    return F.get(F.transform(F.array(own), with_words), 0)


def pseudonymise_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace each person's names by one pseudonym, the same in every file.

    Returns ``doc_id``, ``pseudonymised`` and ``n_replaced`` for every
    readable file version.  The table of ``person`` and ``number``, which
    undoes the replacement, goes to the new folder ``target``, by default one
    in the shared folder; keep it apart from the texts.
    """
    arc = Archive(spark, folder)
    resolved = arc.resolved().withColumn("selected", redaction.select_labels(F.col("spans"), arc.labels()))
    named = stored(resolved.select("doc_id", "text", meant_persons(persons(F.col("selected"))).alias("names")), "named-texts")
    mentions = named.select("doc_id", F.explode("names").alias("n")).select("doc_id", "n.*")
    numbers = written(numbered(mentions.select("person").distinct(), "person", "number"), target or scratch_path(spark, "pseudonyms"))
    escaped = F.regexp_replace("name", r"([^\p{L}\p{Nd}])", r"\\$1")
    own = mentions.join(numbers, "person").groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "number"))).alias("numbers"),
        F.array_sort(F.collect_list(F.struct((-F.length("name")).alias("shorter"), escaped.alias("pattern")))).alias("patterns"),
    )
    one_of = F.array_join(F.transform("patterns", lambda p: p["pattern"]), "|")
    edge = phrases.LETTERS_DIGITS
    pattern = F.concat(F.lit(f"(?<!{edge})(?:"), one_of, F.lit(f")(?!{edge})"))
    texts = named.select("doc_id", "text").join(own, "doc_id", "left").withColumn("pattern", pattern)
    found = F.transform(
        find_all(F.col("text"), F.col("pattern")),
        lambda m: F.struct(m["start"], m["end"], F.concat(F.lit("[PERSON-"), F.element_at("numbers", m["surface"]), F.lit("]")).alias("new")),
    )
    texts = texts.withColumn("found", F.when(F.col("pattern").isNotNull(), found))
    new = F.when(F.col("found").isNull(), F.col("text")).otherwise(replace_ranges(F.col("text"), F.col("found")))
    return texts.select("doc_id", new.alias("pseudonymised"), F.coalesce(F.size("found"), F.lit(0)).cast("bigint").alias("n_replaced"))
