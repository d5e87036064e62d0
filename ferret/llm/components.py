"""Connected components of a link table, computed by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferret.context import new_output_dir
from ferret.scratch import scratch_tables, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id that occurs in ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest id reachable.  Each round maps every node to the first of itself and
    its neighbours in a random order, then to that node's choice, and contracts the links
    accordingly; links within one node vanish, and the rounds end when none is left.  The random order
    leaves about a third of a chain, so even long chains take few rounds.  Tables are written
    every round, so a lost executor costs a stage and not the rounds before it.
    """
    spark = links.sparkSession
    both = lambda df: df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ordered = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("id"))
    with scratch_tables(spark) as keep:
        links = keep(links.select("a", "b"), "links")
        open_links = keep(both(links.where("a <> b")).distinct(), "open_links")
        found = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
        while open_links.head(1):
            choices = keep(open_links.groupBy("a").agg(F.least(ordered("a"), F.min(ordered("b")))["id"].alias("choice")), "choices")
            parents = keep(choices.join(choices.select(F.col("a").alias("choice"), F.col("choice").alias("parent")), "choice").select("a", "parent"), "parents")
            of_a, of_b = parents.alias("of_a"), parents.select(F.col("a").alias("b"), F.col("parent").alias("parent_b"))
            open_links = keep(
                open_links.join(of_a, "a").join(of_b, "b")
                .select(F.col("parent").alias("a"), F.col("parent_b").alias("b")).where("a <> b").distinct(), "open_links")
            found = keep(
                found.join(parents.withColumnRenamed("a", "component"), "component", "left")
                .select("id", F.coalesce("parent", "component").alias("component")), "found_components")
        smallest = found.groupBy("component").agg(F.min("id").alias("smallest"))
        return write_table(found.join(smallest, "component").select("id", F.col("smallest").alias("component")), new_output_dir(spark, "components"))
