"""Very long mails, such as forwarded chains, with many spans each."""

import time

from pyspark.sql import functions as F

from shroud.functions.masking import mask_many_ranges
from shroud.operators.detect import builtin_rule_matches
from shroud.operators.redaction import resolve


def test_time_grows_with_the_text_not_with_its_square(spark):
    # A made-up chain with 30,000 phone numbers.
    n, line = 30_000, "call 202-555-0101 now\n"
    docs = spark.createDataFrame([(line * n,)], "text string")
    text = F.col("text")
    spans = resolve(text, builtin_rule_matches(text), F.array().cast("array<struct<start:int,end:int,label:string>>"))
    start = time.time()
    row = docs.withColumn("spans", spans).select(F.size("spans").alias("n"), mask_many_ranges(text, F.col("spans")).alias("masked")).first()
    assert row.n == n
    assert row.masked == line.replace("202-555-0101", "█" * 12) * n
    assert time.time() - start < 30
