"""A Merkle manifest of a corpus: one digest that stands for all rows, and for every row a short
proof that it is one of them.

The rows of each group, such as a language, are the leaves of a tree; its root and those of the
other groups are the leaves of one more tree. Digests travel forward in time: nodes are visited
in the order of their labels, from the leaves up, and a priority queue holds what was sent to
nodes that are still to come. Every node takes the digests of its children from the queue and
sends its own to its parent. A second sweep in reverse order sends proofs down: each node
passes on the proof it got, with the siblings of the child that it goes to in front.

The queue is external. A task handles the nodes above ``BLOCK`` neighbouring leaves; what
leaves it is a row of a table in the shared folder, which Spark's shuffle sorts and brings to
the task that handles the parent. No task holds more than a block, however large a group is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from forgemetrics.llm.shared import staged

FANOUT = 8  # children of a node, at most
HEIGHT = 3  # levels above the leaves that one task handles
BLOCK = FANOUT**HEIGHT

PROOF_COLUMN = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values in lowercase hexadecimal. A null counts as ``-``, another value
    as the length of its text in bytes, a colon and the text, so no two rows share an input."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def send_digests(leaves: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The digests that each node above ``leaves`` gets from its children, by label
    ``(level, number)``. The highest is that of level ``levels + 1``, which gets the top digest."""
    queue = [(1, i // FANOUT if levels else 0, i, leaf) for i, leaf in enumerate(leaves)]
    got: dict[tuple[int, int], list[str]] = {}
    while queue:
        label = queue[0][:2]
        got[label] = children = []
        while queue and queue[0][:2] == label:
            children.append(heapq.heappop(queue)[3])
        level, number = label
        if level <= levels:
            own = hashlib.sha256("".join(children).encode()).hexdigest()
            heapq.heappush(queue, (level + 1, number // FANOUT if level < levels else 0, number, own))
    return got


def send_proofs(got: dict[tuple[int, int], list[str]], levels: int, proof: list[tuple[str, str]]) -> list[list]:
    """The proof of each leaf below a node whose own is ``proof``: for every level the joined
    digests of the siblings before and after it, from the leaf up."""
    queue: list[tuple[int, int, list]] = [(-levels, 0, proof)]
    leaves = []
    while queue:
        level, number, proof = heapq.heappop(queue)
        if level == 0:
            leaves.append((-number, proof))
            continue
        children = got[-level, -number]
        joined = "".join(children)
        for k in range(len(children)):
            siblings = joined[: 64 * k], joined[64 * (k + 1) :]
            heapq.heappush(queue, (level + 1, number * FANOUT - k, [siblings, *proof]))
    return [proof for _, proof in sorted(leaves, key=lambda leaf: leaf[0])]


def _levels(size: int) -> int:
    """Levels above the nodes of a block, in a tree that has ``size`` nodes beside them."""
    return next((level for level in range(HEIGHT) if size <= FANOUT**level), HEIGHT)


def _in_order(table: pa.Table) -> tuple[pa.Table, int]:
    table = table.sort_by("at")
    return table, _levels(table["size"][0].as_py())


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the place of each row among those of its ``tree`` in the given order, and
    ``size``, how many those are. Rows are dealt out by ranges, so large trees are split."""
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = staged(ranged.withColumn("row_at", F.monotonically_increasing_id()), "manifest-order")
    ranged = ranged.withColumn("part", F.shiftright("row_at", 33))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.min("row_at").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select(
        "tree", "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(of_tree).alias("size"),
    )
    joined = ranged.join(parts, ["tree", "part"])
    return joined.withColumn("at", F.col("row_at") + F.col("shift")).drop("part", "row_at", "shift")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """From numbered leaves the nodes at every ``HEIGHT``-th level, up to one root a tree."""

    def top(table: pa.Table) -> pa.Table:
        table, levels = _in_order(table)
        got = send_digests(table["digest"].to_pylist(), levels)
        first = table.slice(0, 1)
        return pa.table({
            "tree": first["tree"],
            "at": pa.array([first["at"][0].as_py() // BLOCK], pa.int64()),
            "size": pa.array([-(-first["size"][0].as_py() // BLOCK)], pa.int64()),
            "digest": got[levels + 1, 0],
        })

    layers = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(layers) == 1:
        nodes = layers[-1].select("tree", "at", "size", "digest")
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        layers.append(staged(blocks.applyInArrow(top, "tree string, at bigint, size bigint, digest string"), "manifest-nodes"))
        largest = -(-largest // BLOCK)
    return layers


def _descend(layers: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The lowest layer with the ``proof`` of each node and the ``top`` of its tree, from
    ``proofs(tree, at, top, proof)`` of the roots."""

    def pass_on(nodes: pa.Table, sent: pa.Table) -> pa.Table:
        nodes, levels = _in_order(nodes)
        above = [(p["before"], p["after"]) for p in sent["proof"][0].as_py()]
        found = send_proofs(send_digests(nodes["digest"].to_pylist(), levels), levels, above)
        steps = pa.StructArray.from_arrays(
            [pa.array([step[side] for proof in found for step in proof], pa.string()) for side in (0, 1)],
            fields=list(PROOF_TYPE.value_type),
        )
        ends = [0]
        for proof in found:
            ends.append(ends[-1] + len(proof))
        top = pa.array([sent["top"][0].as_py()] * len(nodes), pa.string())
        proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
        return nodes.append_column("top", top).append_column("proof", proof)

    for depth, nodes in enumerate(reversed(layers[:-1]), 2):
        schema = StructType([*nodes.schema, StructField("top", StringType()), StructField("proof", PROOF_COLUMN)])
        children = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        proofs = children.cogroup(proofs.groupBy("tree", F.col("at").alias("block"))).applyInArrow(pass_on, schema)
        if depth < len(layers):
            proofs = staged(proofs, "manifest-proofs")
    return proofs


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, the root of the row's group, ``root``, that of all groups, and ``proof``.

    ``leaves`` has one digest a row in ``leaf`` (:func:`digest`); leave out texts, since its
    columns are shuffled. Within a group rows stand in ascending order, nulls first, and by their
    digest where that ties; groups do so by the bytes of their name. A null group is one of its
    own. Repeated rows are leaves of their own. An empty table gives no rows. Columns of the
    input named like an added one are replaced.
    """
    added = ("subroot", "root", "proof")
    kept = [c for c in leaves.columns if c not in added]
    # One sign before each name keeps the null group apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(
        tree.alias("tree"),
        F.col(order).alias("place"),
        F.col(leaf).alias("digest"),
        F.monotonically_increasing_id().alias("tie"),
        F.struct(*kept).alias("row"),
    )
    numbered = _numbered(staged(rows, "manifest-leaves"), ["place", "digest", "tie"])
    layers = _climb(staged(numbered.select("tree", "at", "size", "digest", "row"), "manifest-numbered"))
    groups = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _climb(_numbered(groups, ["name"]))
    root = upper[-1].select("tree", "at", F.col("digest").alias("top"), F.array().cast(PROOF_COLUMN).alias("proof"))
    subroots = staged(_descend(upper, root), "manifest-groups")
    sent = subroots.select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("digest").alias("top"), "proof"
    )
    found = _descend(layers, sent)
    whole = root.first()
    return found.select(
        "row.*", F.col("top").alias("subroot"), F.lit(whole and whole["top"]).cast("string").alias("root"), "proof"
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``proof`` leads to from a leaf's digest."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, joined from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest_report(docs: DataFrame, received: str) -> DataFrame:
    """The manifest of ``docs(doc_id, source, lang, n_chars, text)``, and whether the text in the
    column ``received``, such as a copy that was read back, still belongs to it."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "lang", digest(*fields, "text").alias("leaf"), digest(*fields, received).alias("seen"))
    found = manifest(leaves, "lang", "doc_id").withColumn("folded_root", fold(F.col("seen"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
