"""Connected components of a link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and
    ``root`` and one row per node except the roots themselves.  Each round
    points greater neighbours at the smallest one, from above and then from
    below, until nothing changes; rounds grow with the logarithm of the
    longest chain.  Only a count and a checksum reach the driver: links are
    joined by a shuffle, since their files, which repeat few values, look small
    enough to broadcast however many rows they hold.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        above = both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(low.hint("merge"), "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(below.union(low).distinct(), "links")
