"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.session import ensure_checkpoint_dir

#: A node under which more than this share of all links hang is a hub.  There are
#: fewer hubs than its inverse, however large the graph.
HUB_SHARE = 1e-3
#: Links that a task reads at least, so that a small graph is not split into many
#: nearly empty files.
TASK_LINKS = 10_000
#: Links that a task collects before it reduces them to a forest.
_HELD_LINKS = 1 << 20
#: The fingerprint of an empty table.
_NO_LINKS = (0, None)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node``, ``component``.

    ``links`` has two columns of 64-bit ids; links with a null id, and nodes without
    a link to another node, are left out.  Each round hangs the nodes below every node
    under its smallest neighbour.  Then each task reduces the links it has to one per
    node.  Once only stars remain, a round changes nothing.  That takes a number of rounds
    logarithmic in the longest path.  Rounds are cut off with reliable checkpoints, so
    a lost executor does not repeat earlier ones.
    """
    ensure_checkpoint_dir(links.sparkSession)
    first, second = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("near")).where("node > near")
    stars = _forest(_forest(pairs).repartition("node")).checkpoint()
    before, state = _NO_LINKS, _fingerprint(stars)
    while state != before:
        stars = _forest(_raised(stars, state[0]).repartition("node")).checkpoint()
        before, state = state, _fingerprint(stars)
    return stars.select("node", F.col("near").alias("component"))


def _raised(stars: DataFrame, count: int) -> DataFrame:
    """Hang each node under the smallest neighbour of the node that it hangs under.

    A hub would be one join key for all nodes below it.  So hubs are broadcast, and
    the links to them are dealt by their other end.
    """
    stars = stars.coalesce(max(1, count // TASK_LINKS))
    least = stars.groupBy("node").agg(F.min("near").alias("least")).withColumnRenamed("node", "key")
    hubs = stars.groupBy(F.col("near").alias("key")).agg(F.count("*").alias("n")).where(F.col("n") > HUB_SHARE * count)
    hubs = hubs.join(least, "key", "left").select(F.col("key").alias("near"), F.coalesce("least", "key").alias("above_hub"))
    marked = stars.join(F.broadcast(hubs), "near", "left")
    dealt = marked.withColumn("key", F.when(F.col("above_hub").isNull(), F.col("near")).otherwise(F.col("node")))
    above = F.when(F.col("above_hub").isNull(), F.coalesce("least", "near")).otherwise(F.col("above_hub"))
    return dealt.join(least, "key", "left").select("node", above.alias("near"))


def _forest(links: DataFrame) -> DataFrame:
    """In each task, link every node to the smallest one that the task's links reach."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = np.zeros((2, 0), np.int64)
        held, rows = [], 0
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            rows += batch.num_rows
            if rows >= max(_HELD_LINKS, forest.shape[1]):
                forest = smallest_reached(np.concatenate([forest, *held], axis=1))
                held, rows = [], 0
        forest = smallest_reached(np.concatenate([forest, *held], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(ends) for ends in forest], ["node", "near"])

    return links.mapInArrow(reduce, "node bigint, near bigint")


def smallest_reached(links: np.ndarray) -> np.ndarray:
    """Each node of the links, but for the smallest of its component, above that one."""
    nodes, ends = np.unique(links, return_inverse=True)
    high, low = ends.reshape(links.shape)
    root = np.arange(len(nodes))
    while True:
        tops = root[high], root[low]
        apart = tops[0] != tops[1]
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(*tops)[apart], np.minimum(*tops)[apart])
        while (root[root] != root).any():
            root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[below], nodes[root[below]]])


def _fingerprint(stars: DataFrame) -> tuple:
    """Number of links and a sum over them that does not depend on their order."""
    hashed = F.xxhash64("node", "near").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(hashed)).first())
