"""Connected components of links between ids, in one task's memory and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewal_radar.llm.tables import stored


def roots(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to n-1 the smallest node that the links (one[i], other[i]) connect it to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[one], root[other])
        before = root.copy()
        np.minimum.at(root, root[one], least)
        np.minimum.at(root, root[other], least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def components(links: DataFrame) -> DataFrame:
    """The component of every id that occurs in ``links`` (columns one and other): (id, component), component the smallest id.

    Each round points every id at the smallest id near it, first from the side of the
    larger ids, then from the smaller (alternating large-star and small-star). The links
    stay as many as the ids at most, no id's links are gathered in one place, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    high, low = F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    stars = stored(links.select(high, low).where("high > low").distinct(), "links")
    before = None
    while (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = stored(moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), "links")
    members = stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.unionByName(stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
