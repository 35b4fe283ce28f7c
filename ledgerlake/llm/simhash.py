"""Near-duplicate groups by exact comparison of SimHash fingerprints.

Distinct fingerprints are dealt into tiles by the number of bits set in each
16-bit quarter. These counts of two fingerprints cannot differ by more than
their distance in bits, so only pairs of tiles whose counts lie within the
radius are compared, each with one exclusive-or and bit count over all their
pairs. A tile pair reports its groups, never all links, so thousands of near
copies cost no more rows than there are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import SMALL_SLICE_BYTES, byte_table, checkpointed, identified, split_words, text_slices, with_row_key

TILE = 1024
SEED = 42


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of every text: a bit is 1 if more than half the shingle hashes set it; 0 without words."""
    words = split_words(texts, byte_table(lower=True))
    raw, starts, first = words.data.tobytes(), words.starts.tolist(), words.first.tolist()
    hashes, edges = [], [0]
    for begin, end in zip(first, first[1:]):
        size = min(shingle, end - begin)
        if size:
            hashes += [xxhash.xxh64_intdigest(raw[a : b - 1], SEED) for a, b in zip(starts[begin : end - size + 1], starts[begin + size : end + 1])]
        edges.append(len(hashes))
    edges = np.array(edges)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(np.diff(edges))
    if len(some):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, edges[some], axis=0, dtype=np.int32)
        major = ones * 2 > np.diff(edges)[some, None]
        out[some] = np.packbits(major, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def groups(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest member of the group of each of ``size`` items that the links ``left``-``right`` connect."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        open_links = a != b
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for a, b in zip(batch.column("left_tile"), batch.column("right_tile")):
                x, y = (np.unique(t.values.to_numpy()) for t in (a, b))
                left, right = np.nonzero(np.bitwise_count((x[:, None] ^ y[None, :]).view(np.uint64)) <= radius)
                if len(left):
                    both = np.concatenate([x, y])
                    both_ids, place = np.unique(both, return_inverse=True)
                    root = groups(place[left], place[len(x) + right], len(both_ids))
                    moved = np.flatnonzero(root != np.arange(len(root)))
                    found.append(np.stack([both_ids[moved], both_ids[root[moved]]]))
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in np.concatenate(found, axis=1)], ["a", "b"])

    return run


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all values of ``distinct.fingerprint`` within ``radius`` bits of each other."""
    quarters = ["p0", "p1", "p2", "p3"]
    counted = distinct.select("fingerprint", *[F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))).alias(q) for k, q in enumerate(quarters)])
    parts = counted.groupBy(quarters).agg(F.ceil(F.count("*") / TILE).alias("parts"))
    # At most 17^4 rows: each of the four counts lies between 0 and 16.
    dealt = counted.join(F.broadcast(parts), quarters).withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    tiles = dealt.groupBy(*quarters, "part").agg(F.collect_list("fingerprint").alias("tile"))
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(q) for q, v in zip(quarters, s)]) for s in steps])
    left = tiles.withColumn("step", F.explode(offsets)).select(
        *[(F.col(q) + F.col(f"step.{q}")).alias(q) for q in quarters], F.col("part").alias("left_part"), F.col("tile").alias("left_tile"),
        F.expr(" and ".join(f"step.{q} = 0" for q in quarters)).alias("same"),
    )
    right = tiles.withColumnsRenamed({"part": "right_part", "tile": "right_tile"})
    pairs = left.join(right, quarters).filter("not same or left_part <= right_part").select("left_tile", "right_tile")
    return pairs.mapInArrow(_compare(radius), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Smallest connected value (``root``) of every ``value`` that the links (a, b) hold.

    Each turn hangs all larger neighbours of a value on its smallest one, then
    all smaller ones; the number of turns grows with the logarithm of the
    longest chain. Every turn is checkpointed.
    """
    links, before = checkpointed(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("value"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a")
        links = checkpointed(down.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct())


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint of every text and the near-duplicate group it belongs to.

    Fingerprints link when they differ in at most ``radius`` bits, and groups
    are what links connect. Columns: doc_id, fingerprint (16 hex digits),
    component_id (smallest id of the group; null only if no member has an id).
    Texts without words, null ones too, have fingerprint zero and form a group
    like any other. One row per input row.
    """
    named = identified(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
            found = fingerprints(part.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    rows = checkpointed(named.mapInArrow(run, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, fingerprint long"))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected(near_links(distinct, radius)).withColumnRenamed("value", "fingerprint")
    rooted = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(first, "root").select("fingerprint", "component_id")
    return rows.join(component, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    The smallest id stays, one that is null only if the group has no other; of
    rows that share it, one stays.
    """
    keyed = with_row_key(docs, id_col, text_col)
    groups = simhash_components(keyed, "__key", text_col)
    kept = groups.select(F.col("component_id").alias("__key")).distinct()
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_components(spark.read.parquet(f"{folder}/documents.parquet"))
