"""Connected components of links that may form long chains and very large stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each pass hangs neighbours under the smallest id that they can see, first those
    above an id, then those below it, until every component is a star. Passes grow
    with the logarithm of the longest chain. Each is two aggregations and two joins
    whose rows stay in proportion to the links, and is stored in the shared folder,
    so a lost executor costs one pass. Links to oneself and links with a null are
    ignored; no links give an empty result.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a != b").distinct(), "links")
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
              .unionAll(low.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(
            up.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionAll(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
