"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones (the star
    algorithm of Kiveris et al., 2014).  Each step is a sum by key and a join,
    so no component is ever gathered in one task.  Links with a null end count
    for nothing.
    """
    shared_dir(links.sparkSession)  # names the folder that checkpoint() writes to
    a, b = F.col("a"), F.col("b")
    links = links.select("a", "b").filter(a != b)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = both.join(least, "a").filter(b > a).select(b.alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = (
            links.join(least, "a")
            .select(F.explode(F.array(a, b)).alias("a"), F.col("root").alias("b"))
            .filter(a != b)
            .distinct()
            .checkpoint()
        )
    roots = links.select(b.alias("node")).distinct()
    return links.select(a.alias("node"), b.alias("root")).unionByName(roots.withColumn("root", F.col("node")))
