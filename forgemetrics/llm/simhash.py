"""Near-duplicate documents by SimHash fingerprints of 64 bits and their Hamming distance.

Equal fingerprints are first folded into one. Two fingerprints that differ in few bits agree
on some blocks of them whatever the bits are, so every fingerprint goes to one shard for each
choice of blocks. A shard that holds more than ``CROWDED`` fingerprints is parted once more by
their distance to a vantage point of its own, and a fingerprint close to a boundary is also
queried in the next part. Within a shard a vantage-point tree finds the links exactly:
the triangle inequality rules out branches without comparing their members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgemetrics.llm.shared import read_table, staged, unused_name, words_lower
from forgemetrics.operators.graph import linked_components

SEED = 42
SHARD = 1_000  # fingerprints that shards of unrelated texts hold on average, at most
CROWDED = 4_000  # fingerprints from which a shard is parted by distance
LEAF = 64  # fingerprints of a tree's leaf, compared with one another
PIECE = 100_000  # shingles whose bits are counted at a time


def fingerprint_of(text: str | None, words: int = 4) -> int:
    """SimHash of the lower-cased text's shingles of ``words`` words, repeats included.

    A text of fewer words is one shingle; a text without words has fingerprint zero. A bit
    is set if it is set in over half of the shingles' XXH64 hashes.
    """
    from xxhash import xxh64_intdigest

    found = words_lower(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(words, len(found)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), PIECE):
        hashes = np.array(
            [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + PIECE], ends[at : at + PIECE])],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * ones > len(ends), bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return run(text)


def shard_links(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect all of ``values`` (distinct uint64) within ``bits`` of each other.

    Builds and searches a vantage-point tree at once. Each branch gets its own points and, as
    guests, the points of other branches that its boundary leaves within reach. Returns pairs
    (value, smallest value linked to it), so a dense shard gives no more pairs than values.
    """
    values = np.sort(values)
    groups = np.arange(len(values))
    todo = [(groups.copy(), np.empty(0, np.int64))]
    while todo:
        own, guests = todo.pop()
        if len(own) > LEAF:
            far = np.bitwise_count(values[own] ^ values[own[0]]).astype(np.int64)
            far_guests = np.bitwise_count(values[guests] ^ values[own[0]]).astype(np.int64)
            middle = int(np.median(far))
            inner = far <= middle
            if not inner.all():
                near_outer = own[~inner & (far <= middle + bits)]
                todo.append((own[inner], np.concatenate((guests[far_guests <= middle + bits], near_outer))))
                todo.append((own[~inner], guests[far_guests > middle - bits]))
                continue
            # No distance parts these points: compare a leaf of them with all others.
            todo.append((own[LEAF:], guests))
            own, guests = own[:LEAF], np.concatenate((own[LEAF:], guests))
        every = np.concatenate((own, guests))
        near = np.bitwise_count(values[own][:, None] ^ values[every][None, :]) <= bits
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            met = groups[every[near[row]]]
            if (met != met[0]).any():
                groups[np.isin(groups, met)] = met.min()
    linked = np.flatnonzero(groups != np.arange(len(values)))
    return [(int(values[i]), int(values[groups[i]])) for i in linked]


def _block_keys(value: str, bits: int, shared: int) -> Column:
    """One key for each choice of ``shared`` out of ``bits + shared`` blocks of ``value``:
    numbers that differ in ``bits`` bits or fewer have at least one key in common."""
    blocks = bits + shared
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, shared)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(n).alias("choice"), F.col(value).bitwiseAND(F.lit(signed)).alias("part")))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct numbers ``fp`` within ``bits`` bits.

    The number of blocks that must agree grows with the logarithm of the row count, which
    keeps shards of unrelated fingerprints small at any size.
    """
    n = prints.count()
    shared = next(k for k in range(1, 9) if n / 2 ** (64 * k / (bits + k)) <= SHARD or k == 8)
    keyed = prints.select("fp", F.explode(_block_keys("fp", bits, shared)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("vantage"))
    crowded = sizes.where(F.col("n") > CROWDED).select("key", "vantage")
    # Rings around the vantage point, each as wide as the reach of a link. A fingerprint
    # belongs to its own ring and is queried in the next one, which holds its farther links.
    ring = F.floor(F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage"))) / F.lit(bits + 1)).cast("int")
    parted = (
        keyed.join(staged(crowded, "crowded-shards"), "key", "left")
        .withColumn("ring", ring)
        .withColumn("ring", F.explode(F.when(F.col("ring").isNull(), F.array(F.lit(0))).otherwise(
            F.array(F.col("ring"), F.col("ring") + 1))))
    )
    shards = parted.groupBy("key", "ring").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def linked(shards: pd.Series) -> pd.Series:
        found = []
        for fps in shards:
            pairs = shard_links(np.asarray(fps, dtype=np.int64).view(np.uint64), bits)
            signed = np.array(pairs, dtype=np.uint64).view(np.int64).reshape(-1, 2).tolist()
            found.append([{"a": a, "b": b} for a, b in signed])
        return pd.Series(found)

    return shards.select(F.explode(linked("fps")).alias("link")).select("link.*").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``bits`` bits.

    Returns one row per input row: ``id_col``, ``text_hash`` (XXH64 of the text, which
    tells apart rows that share an id), ``fp`` and ``component_id``, the smallest id in the
    group. Null, empty and blank texts have fingerprint zero and are linked like any other;
    null ids are never the smallest, and a group with no other id has a null component. No
    other input column is read.
    """
    signed = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            fingerprint(F.col(text_col), words).alias("fp"),
        ),
        "fingerprints",
    )
    prints = staged(signed.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = linked_components(fingerprint_links(prints.select("fp"), bits))
    grouped = prints.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    grouped = staged(grouped, "fingerprint-groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(smallest, "root").select("fp", "component_id")
    return signed.join(component, "fp").select(F.col("id").alias(id_col), "text_hash", "fp", "component_id")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, and of
    rows sharing that id the one with the smallest text hash. Columns are unchanged."""
    groups = near_duplicates(docs, id_col, text_col, words, bits)
    # Ids are null only where the whole group has none; such a group goes by its fingerprint.
    of_group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fp"))]
    row = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("text_hash").alias("hash"))
    kept = groups.groupBy(*[c.alias(f"g{i}") for i, c in enumerate(of_group)]).agg(F.min(row).alias("kept"))
    # The join and the removal of repeated rows go by the same two columns, neither of them null,
    # so that whole texts are shuffled once.
    row_id, text_hash = unused_name(docs, "row_id"), unused_name(docs, "text_hash")
    known = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    kept = kept.select(known(F.col("kept.id")).alias(row_id), F.col("kept.hash").alias(text_hash)).distinct()
    hashed = docs.withColumn(row_id, known(F.col(id_col))).withColumn(text_hash, F.xxhash64(text_col))
    found = hashed.join(staged(kept, "kept-documents"), [row_id, text_hash], "left_semi")
    return found.dropDuplicates([row_id, text_hash]).drop(row_id, text_hash)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the group of near-duplicates it is
    in, to choose which copies a corpus keeps."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
