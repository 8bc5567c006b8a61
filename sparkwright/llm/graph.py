"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, itself included: rows (id, component).

    ``links`` has two columns of ids, in any direction; ids without a link don't occur in the result. Each pass
    points the neighbours of an id at its smallest neighbour, first the larger ones, then the rest, so that every
    component turns into a star around its smallest id in about log(ids) passes. Nulls link nothing.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id > to").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("to", "id"))
        near = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        large = both.join(near, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        near = large.groupBy("id").agg(F.min("to").alias("least"))
        rest = large.join(near, "id").where("to > least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = stored(rest.union(near.select("id", "least")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "to") % (1 << 31))).first()
        if now == before:
            return edges.select("id", F.col("to").alias("component"))
        before = now
