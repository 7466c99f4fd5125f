"""Connected components, in general and of the profile-SIM installation graph.

Every round replaces the edges by ones that point to smaller nodes: first each
node hands its smallest neighbour to its larger ones, then to its smaller ones.
The edges become stars around the smallest node of each component, in a number
of rounds that grows with the logarithm of the longest chain. Rounds are grouped
minima and equi-joins, and each is written to the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simbill.session import new_work_dir


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, from edges ``a`` and ``b``.

    Nodes of any one orderable type; edges with a NULL end or from a node to
    itself say nothing and are left out, so nodes without other edges don't appear.
    """
    spark = edges.sparkSession

    def written(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "components")
        rows.write.parquet(path)
        back = spark.read.schema(rows.schema).parquet(path)
        return back, tuple(back.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, mark = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        links, now = written(small)
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def profile_sim_components(profiles: DataFrame) -> DataFrame:
    """Profiles (pid text as delivered) and SIMs linked by installations, labelled by the smallest profile."""
    # "p" sorts before "s", so the smallest node of a component is its smallest profile.
    pid, sim = F.concat(F.lit("p"), "profile"), F.concat(F.lit("s"), "sim")
    roots = connected(profiles.select(pid.alias("a"), sim.alias("b")))
    alone = profiles.select(pid.alias("node")).distinct().join(roots, "node", "left_anti")
    nodes = roots.union(alone.select("node", "node")).select(
        F.when(F.col("node").startswith("p"), "profile").otherwise("sim").alias("node_type"),
        F.substring("node", 2, 2**31 - 1).alias("node_id"), F.substring("root", 2, 2**31 - 1).alias("component_id"),
    )
    sizes = nodes.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return nodes.join(sizes, "component_id").select("node_type", "node_id", "component_id", "component_size")
