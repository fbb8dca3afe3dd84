"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint


def component_ids(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has two columns of ids, ``a`` and ``b``, in either direction; repeated links
    and links to itself do no harm.  In each round every id takes the smallest of its
    neighbours, and of that one's choice, as its own; links between ids that now agree vanish and
    the rest are drawn between the choices.  Minima are combined before each shuffle, so
    an id with very many links is no burden.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    left = checkpoint(both)
    found = checkpoint(left.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id")))
    while not left.isEmpty():
        choice = left.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("v"), F.least("a", "b").alias("to"))
        further = choice.select(F.col("v").alias("to"), F.col("to").alias("next"))
        choice = checkpoint(choice.join(further, "to", "left").select("v", F.least("to", "next").alias("to")))
        found = checkpoint(found.join(choice, F.col("component") == F.col("v"), "left")
                           .select("id", F.coalesce("to", "component").alias("component")))
        one, two = (choice.select(F.col("v").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b"))
        left = checkpoint(left.join(one, "a").join(two, "b").where("a_to <> b_to")
                          .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct())
    return found
