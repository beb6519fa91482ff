"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near") % (1 << 40))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest reachable node of every linked node, as (node, component).

    Links are moved to each node's smallest neighbour, first from the larger neighbours and then from the smaller
    ones, until nothing changes; the number of steps grows with the logarithm of the longest chain. A node's links
    are only ever summarised by their minimum, so a node with very many links does not gather them in one task.
    Rows with a null end and links from a node to itself are ignored.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    links = stored(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(high.alias("node"), low.alias("near")).distinct(),
        "links",
    )
    before = None
    now = _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        large = large.unionByName(least.where("low < node").select("node", F.col("low").alias("near"))).distinct()
        least = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(least, "node").where("near > low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        links = stored(small.unionByName(least.select("node", F.col("low").alias("near"))).distinct(), "links")
        before, now = now, _state(links)
    roots = links.select(F.col("near").alias("node")).distinct()
    return links.select("node", F.col("near").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
