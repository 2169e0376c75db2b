"""Graph computations over people and repositories, as iterated DataFrame joins.

Both algorithms keep the graph as edge and vertex DataFrames partitioned across the
cluster; the driver only sees one number per iteration (a convergence measure). Lineage is
cut with ``checkpoint()`` (reliable, into ``spark.checkpoint.dir``) every few iterations so
plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ensure_checkpoint_dir(spark) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        from forgemetrics.catalog import state_root

        sc.setCheckpointDir(state_root(spark) + "/checkpoints")


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of weighted directed ``edges(src, dst, weight)`` over ``nodes(id)``.

    Each node passes ``damping`` of its rank along its out-edges in proportion to weight;
    nodes without out-edges spread theirs evenly over all nodes; every node also gets
    ``(1 - damping) / N``. Iterates to an L1 change below ``tol``, or fails after ``max_iter``
    iterations. Returns ``(id, rank)``.
    """
    spark = edges.sparkSession
    _ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    links = links.checkpoint()
    flagged = nodes.join(out_w.select(F.col("src").alias("id"), F.lit(False).alias("_dangling")), "id", "left")
    flagged = flagged.select("id", F.coalesce("_dangling", F.lit(True)).alias("dangling")).checkpoint()
    ranks = flagged.select("id", "dangling", F.lit(1.0 / n).alias("rank"))
    for i in range(1, max_iter + 1):
        dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        contrib = (
            links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib, "id", "left").select(
            "id", "dangling", (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        if i % checkpoint_every == 0:
            new = new.checkpoint()
            change = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            ranks = new.drop("_old")
            if change < tol:
                break
        else:
            ranks = new.drop("_old")
    else:
        raise RuntimeError(f"ranks still change by {tol} or more after {max_iter} iterations")
    return ranks.select("id", "rank")


def linked_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as ``edges(a, b)`` over comparable values.

    Returns ``(node, component)`` for every node that has an edge to another one, the
    component named by its smallest node. Nulls and edges from a node to itself are ignored.

    Alternates two steps until the edges stop changing: every node hands its larger
    neighbours to its smallest one, then every node hands its smaller neighbours to the
    smallest of them. Paths shrink by a constant factor a round, so long chains take few
    rounds, and no step lists the pairs of a component or holds one in a task.
    """
    _ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
        .checkpoint()
    )
    mark = _fingerprint(links)
    while True:
        ends = links.select(F.col("lo").alias("node"), F.col("lo").alias("other")).unionByName(
            links.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
        )
        lowest = ends.groupBy("node").agg(F.min("other").alias("low"))
        larger = links.join(lowest, F.col("lo") == F.col("node")).select("hi", F.col("low").alias("lo")).distinct()
        root = larger.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))
        links = (
            larger.join(root, F.col("hi") == F.col("node"))
            .where(F.col("lo") != F.col("low"))
            .select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
            .unionByName(root.select(F.col("node").alias("hi"), F.col("low").alias("lo")))
            .distinct()
            .checkpoint()
        )
        before, mark = mark, _fingerprint(links)
        if mark == before:
            break
    roots = links.select(F.col("lo").alias("node")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and two order-free hash sums: equal only for equal sets of links."""
    as_sum = [F.sum(h("hi", "lo").cast("decimal(38,0)")) for h in (F.xxhash64, F.hash)]
    return tuple(links.agg(F.count(F.lit(1)), *as_sum).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """Components of a bipartite ``pairs(item, link)`` graph: items sharing a link are
    connected. Returns ``(item, component)`` with the component named by its smallest item.

    Each link ties its items to the smallest of them, which keeps the edges as many as the
    pairs however many items share a link.
    """
    pairs = pairs.select("item", "link").distinct()
    first = pairs.groupBy("link").agg(F.min("item").alias("b"))
    found = linked_components(pairs.join(first, "link").select(F.col("item").alias("a"), "b"))
    return (
        pairs.select("item").distinct()
        .join(found.withColumnRenamed("node", "item"), "item", "left")
        .select("item", F.coalesce("component", "item").alias("component"))
    )
