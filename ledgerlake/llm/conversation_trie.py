"""Prefix tree of conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes, so each shared turn
has to be computed or cached once. A node is named by a running hash of its
turns. Subtree totals come from contracting the tree: each round takes away all
leaves and every other node of the chains without branches, so even a chain of
a million turns is gone after some twenty rounds. Going through the rounds
backwards then gives the totals of the nodes that were taken out of chains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import byte_table, shuffle_partitions, split_words, text_slices
from ledgerlake.session import new_run_dir

#: Odd multipliers of the two halves of the running hash.
BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
#: Turns, and the two halves of the hash over them, that came before.
Before = tuple[int, np.ndarray]
NOTHING: Before = (0, np.zeros(2, np.uint64))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def powers(n: int) -> np.ndarray:
    """Both multipliers to the powers 0 to ``n``."""
    with np.errstate(over="ignore"):
        return np.vstack([np.ones((1, 2), np.uint64), np.cumprod(np.tile(BASES, (n, 1)), axis=0, dtype=np.uint64)])


def after(before: Before, hashes: np.ndarray) -> np.ndarray:
    """Running hashes that were taken from the start of a run, continued from what came ``before`` the run."""
    with np.errstate(over="ignore"):
        return before[1] + hashes * np.array([pow(int(b), before[0], 1 << 64) for b in BASES], np.uint64)


def _running_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and running hash of every turn within its conversation, as far as this sorted partition holds it."""
    table, current, before = byte_table(), None, NOTHING
    for part in text_slices(batches):
        conv = part.column("conv_id").to_numpy()
        first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        sizes = np.diff(np.append(first, len(conv)))
        place = np.arange(len(conv)) - np.repeat(first, sizes)
        turns = zip(part.column("role").to_pylist(), part.column("text").to_pylist())
        own = np.frombuffer(b"".join([xxhash.xxh3_128_digest(role.encode() + b"\xff" + text.encode()) for role, text in turns]), np.uint64).reshape(-1, 2)
        with np.errstate(over="ignore"):
            terms = own * powers(int(place.max()))[place]
            sums = np.vstack([np.zeros((1, 2), np.uint64), np.cumsum(terms, axis=0, dtype=np.uint64)])
            key = sums[1:] - np.repeat(sums[first], sizes, axis=0)
            parent = key - terms
        n = place + 1
        if conv[0] == current:
            key[: sizes[0]], parent[: sizes[0]] = after(before, key[: sizes[0]]), after(before, parent[: sizes[0]])
            n[: sizes[0]] += before[0]
        current, before = conv[-1], (int(n[-1]), key[-1])
        words = np.diff(split_words(part.column("text"), table).first)
        block = np.full(len(conv), TaskContext.get().partitionId(), np.int32)
        columns = [part.column("conv_id"), *map(pa.array, (block, n, *key.view(np.int64).T, *parent.view(np.int64).T, words))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "depth", "key1", "key2", "parent1", "parent2", "words"])


def _carried(runs: DataFrame) -> dict[tuple[int, int], Before]:
    """What came before the part of a conversation that lies in a later partition.

    Only conversations at the border of two partitions go on in another one, so there are no more entries than partitions.
    """
    edges = runs.groupBy("block").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).collect()
    split = {r.low for r in edges} & {s.high for s in edges}
    ends = runs.filter(F.col("conv_id").isin(list(split))).groupBy("conv_id", "block").agg(F.max(F.struct("depth", "key1", "key2")).alias("end"))
    found, current, before = {}, None, NOTHING
    for r in sorted(ends.collect()):
        before = before if r.conv_id == current else NOTHING
        found[r.block, r.conv_id] = before
        current, key = r.conv_id, np.array([r.end.key1, r.end.key2]).astype(np.int64).view(np.uint64)
        before = (before[0] + r.end.depth, after(before, key))
    return {k: v for k, v in found.items() if v[0]}


def turn_keys(turns: DataFrame, folder: str) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) as a place in the tree.

    Columns: conv_id, depth (from 1), key1 and key2 (hash of the turns up to
    this one), parent1 and parent2 (of those before it), words. Turns are
    ordered across partitions, so one conversation may fill many of them.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.repartitionByRange(shuffle_partitions(turns.sparkSession), *order).sortWithinPartitions(*order).select("conv_id", "role", "text")
    runs = _write(ordered.mapInArrow(_running_hashes, "conv_id long, block int, depth long, key1 long, key2 long, parent1 long, parent2 long, words long"), folder)
    carried = _carried(runs)
    if not carried:
        return runs.drop("block")

    def carry_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, conv, depth = (batch.column(c).to_numpy() for c in ("block", "conv_id", "depth"))
            keys = np.stack([batch.column(c).to_numpy() for c in ("key1", "key2", "parent1", "parent2")], axis=1).view(np.uint64)
            depth = depth.copy()
            for b, c in set(zip(block.tolist(), conv.tolist())) & carried.keys():
                own, before = (block == b) & (conv == c), carried[b, c]
                keys[own] = np.hstack([after(before, keys[own, :2]), after(before, keys[own, 2:])])
                depth[own] += before[0]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(depth), *map(pa.array, keys.view(np.int64).T), batch.column("words")], ["conv_id", "depth", "key1", "key2", "parent1", "parent2", "words"])

    return runs.mapInArrow(carry_on, "conv_id long, depth long, key1 long, key2 long, parent1 long, parent2 long, words long")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each key joined by commas, in pieces; rows come sorted by key and id."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("key1", "key2")], axis=1)
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        ids = batch.column("conv_id").to_pylist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ids)])]
        yield pa.RecordBatch.from_arrays([*map(pa.array, keys[first].T), batch.column("conv_id").take(pa.array(first)), pa.array(texts, pa.string())], ["key1", "key2", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each key joined by commas, read one after the other."""
    current, state = None, None
    for batch in batches:
        found = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("key1", "key2", "ids"))):
            if key == current:
                state.update(b",")
            else:
                if current:
                    found.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256()
            state.update(ids.encode())
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(("key1", "key2", "ends_sha256"), x)) for x in found])
    if current:
        yield pa.RecordBatch.from_pylist([{"key1": current[0], "key2": current[1], "ends_sha256": state.hexdigest()}])


def end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the ids (conv_id) that share a key, in ascending order.

    The ids are sorted and joined in many tasks, also those of one key; only the digest itself runs over them in one.
    """
    n, order = shuffle_partitions(ends.sparkSession), ["key1", "key2", "conv_id"]
    pieces = ends.select(order).repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(_joined_ids, "key1 long, key2 long, first long, ids string")
    return pieces.repartition(n, "key1", "key2").sortWithinPartitions("key1", "key2", "first").select("key1", "key2", "ids").mapInArrow(_digests, "key1 long, key2 long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str], folder: str) -> DataFrame:
    """Sums of ``values`` over the subtree of every node; columns conv_id, depth and ``values``.

    ``nodes`` holds conv_id and depth, which name a node together, those of its
    parent (up_conv, up_depth; null for the root), n_children and ``values``.
    """
    name, passed = ["conv_id", "depth"], [f"passed_{v}" for v in values]
    # passed_*: sums of the nodes taken out between a node and its present parent.
    # All joins are on a node's own name, so a node with very many children loads no task.
    live = nodes.select(*name, "up_conv", "up_depth", F.col("n_children").alias("n"), *values, *[F.lit(0).cast("long").alias(p) for p in passed])
    rounds: list[DataFrame] = []
    for turn in count():
        gone = live.filter("n = 0")
        leaf = F.col("n") == 0
        below = live.groupBy(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth")).agg(
            F.count_if(~leaf).alias("n"), F.min(F.when(~leaf, F.struct(*name))).alias("child"),
            *[F.sum(F.when(leaf, F.col(v) + F.col(p)).otherwise(0)).alias(f"more_{v}") for v, p in zip(values, passed)],
        )
        raked = live.filter("n > 0").drop("n").join(below, name).select(*name, "up_conv", "up_depth", "n", "child", *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values], *passed)

        def bit(depth: str) -> Column:
            return F.shiftright(depth, turn % 40).bitwiseAND(F.lit(1))

        # Neighbours are never taken out together, as one of them has this bit of its depth set and the other has not.
        leaves_chain = (F.col("n") == 1) & F.col("up_conv").isNotNull() & (bit("depth") == 1) & (bit("up_depth") == 0)
        raked = raked.withColumn("out", leaves_chain)
        out = raked.filter("out").select("child.*", F.struct(*name, "up_conv", "up_depth", *values, *passed).alias("link"))
        linked = raked.join(out, name, "left")
        state = linked.select(
            *name,
            *[F.when(F.col("link").isNull(), F.col(c)).otherwise(F.col(f"link.{c}")).alias(c) for c in ("up_conv", "up_depth")],
            "n", *values,
            *[(F.col(p) + F.coalesce(F.col(f"link.{v}") + F.col(f"link.{p}"), F.lit(0))).alias(p) for v, p in zip(values, passed)],
            "out",
            F.when(F.col("link").isNotNull(), F.struct("link.conv_id", "link.depth", *[(F.col(f"link.{v}") + F.col(p)).alias(v) for v, p in zip(values, passed)])).alias("above"),
        )
        state = _write(state, f"{folder}/round-{turn}")
        rounds.append((gone.select(*name, *values), state.filter("above is not null").select(*name, "above")))
        live = state.filter("not out").drop("out", "above")
        if live.isEmpty():
            break
    totals = None
    for turn, (gone, links) in reversed(list(enumerate(rounds))):
        if totals is not None:
            rebuilt = links.join(totals, name).select("above.conv_id", "above.depth", *[(F.col(v) + F.col(f"above.{v}")).alias(v) for v in values])
            gone = gone.union(totals).union(_write(rebuilt, f"{folder}/back-{turn}"))
        totals = gone
    return totals


def conversation_trie(
    turns: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    conversations: DataFrame | None = None,
) -> DataFrame:
    """Prefix tree of conversations: one row for each distinct sequence of first turns, the empty one included.

    Columns: conv_id (smallest conversation that begins so), depth (turns),
    parent_conv_id (null for the root), n_convs (conversations that begin so),
    n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (words that the subtree's conversations share, counted for each but one) and
    ends_sha256 (digest of the ids of conversations that end here).

    Turns follow ``order_col``, null first, and on ties role and text; a null
    role or text counts as empty, and repeated rows are turns of their own. Rows
    without an integer conversation id are left out. ``conversations`` may name
    further conversations that have no turns. Without any there are no nodes.
    """
    spark, target = turns.sparkSession, new_run_dir(turns.sparkSession, "conversations")
    named = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(order_col).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    keyed = turn_keys(named.filter("conv_id is not null"), f"{target}/turns")
    ends = keyed.groupBy("conv_id").agg(F.max_by(F.struct("key1", "key2"), "depth").alias("end")).select("conv_id", "end.key1", "end.key2")
    if conversations is not None:
        every = conversations.select(F.col(id_col).cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        ends = every.join(ends, "conv_id", "full").select("conv_id", F.coalesce("key1", F.lit(0)).alias("key1"), F.coalesce("key2", F.lit(0)).alias("key2"))
    ends = _write(ends, f"{target}/ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    inner = keyed.groupBy("key1", "key2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("depth", "parent1", "parent2", "words")])
    zero = [F.lit(0).cast("long").alias(c) for c in ("key1", "key2", "depth", "parent1", "parent2", "words")]
    nodes = _write(inner.unionByName(root.select("*", *zero)), f"{target}/nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent1").alias("key1"), F.col("parent2").alias("key2")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("up_conv"))
    tree = nodes.join(children, ["key1", "key2"], "left").fillna(0, ["n_children"]).join(parents, ["parent1", "parent2"]).select(
        "key1", "key2", "conv_id", "depth", "n_convs", "n_children",
        F.expr("if(depth > 0, up_conv, null)").alias("up_conv"), F.expr("if(depth > 0, depth - 1, null)").alias("up_depth"),
        F.expr("if(n_children = 0, 1L, 0L)").alias("n_leaves"), F.expr("(n_convs - 1) * words").alias("saved_tokens"),
    )
    tree = _write(tree, f"{target}/tree")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"], target)
    found = tree.drop("n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"]).join(end_digests(ends), ["key1", "key2"], "left")
    none = hashlib.sha256().hexdigest()
    return found.select("conv_id", "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
