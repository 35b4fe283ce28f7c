"""Find copies of benchmark items in training documents, edited ones too.

Rare words of the items seed the search. A copy that must hold 80 % of an
item's words lacks at most a fifth of them, so it holds at least one of any
fifth and one more; the rarest ones are chosen, and a document becomes a
candidate when it holds one. That loses no copy, while words that many items and
documents share bring nobody together. Smith-Waterman alignment of the
surrounding passage with the item then decides, so changed, missing or added
words do not hide a copy. Each distinct passage is aligned once per item, and
only if it holds enough of the item's words in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import BLANKS, SMALL_SLICE_BYTES, byte_table, checkpointed, identified, split_words, text_slices, with_row_key, word_hashes

#: ASCII characters other than letters and digits separate words, and case is ignored.
PLAIN = byte_table(separators=(*BLANKS, *(b for b in range(128) if not chr(b).isalnum())))
#: Places of the word table that is sent to all tasks: 4 MB, however large the benchmark.
PLACES = 1 << 22
#: Items of fewer words count only where they stand as a whole.
SHORT = 5
#: Alignment: a matching word, a changed word, a missing or added word. The low part counts matches.
UNIT = 1 << 20
MATCH, CHANGE, GAP = 2 * UNIT + 1, -UNIT, -UNIT


def matched_words(passage: np.ndarray, item: np.ndarray) -> int:
    """Number of equal words in the best local alignment of two word sequences."""
    steps = np.arange(len(passage), dtype=np.int64) * GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        reached = np.maximum(np.maximum(row[:-1] + np.where(passage == word, MATCH, CHANGE), row[1:] + GAP), 0)
        row[1:] = np.maximum.accumulate(reached - steps) + steps
        best = max(best, int(row.max()))
    return best % UNIT


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the first word of each text (one more entry than texts)."""
    words = split_words(pc.utf8_lower(texts), PLAIN)
    return word_hashes(words), words.first


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        hashes, first = _hashed(part.column("text"))
        words = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), words], ["item_id", "item"])


def word_table(words: DataFrame) -> np.ndarray:
    """A byte for each place that words hash to: 0 for none, else 1 and the binary logarithm of the longest item (``length``) that seeks one of them."""
    table = np.zeros(PLACES, np.uint8)
    size = F.length(F.bin("length")).cast("int")
    found = words.groupBy(F.col("word").bitwiseAND(F.lit(PLACES - 1)).cast("int").alias("place")).agg(F.max(size).alias("size")).toArrow()
    table[found["place"].to_numpy()] = found["size"].to_numpy()
    return table


def _word_counts(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often the words of the benchmark occur in each slice of the texts."""
    for part in text_slices(batches):
        hashes, _ = _hashed(part.column("text"))
        words, counts = np.unique(hashes[table[hashes & np.uint64(PLACES - 1)] > 0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _passages(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of words around seeds, as wide as the longest item that seeks them."""
    for part in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
        hashes, first = _hashed(part.column("text"))
        sizes = table[hashes & np.uint64(PLACES - 1)]
        hits = np.flatnonzero(sizes)
        owner = np.searchsorted(first, hits, side="right") - 1
        margin = 1 << sizes[hits].astype(np.int64)
        begin, end = np.maximum(hits - margin, first[owner]), np.minimum(hits + 1 + margin, first[owner + 1])
        cuts = np.flatnonzero(begin[1:] >= np.maximum.accumulate(end)[:-1]) + 1  # stretches that overlap become one
        groups = [h for h in np.split(np.arange(len(hits)), cuts) if len(h)]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").take(pa.array([int(owner[h[0]]) for h in groups], pa.int64())),
                pa.array([hashes[begin[h].min() : end[h].max()].tobytes() for h in groups], pa.binary()),
                pa.array([np.unique(hashes[hits[h]]).view(np.int64) for h in groups], pa.list_(pa.int64())),
            ],
            ["doc_id", "passage", "words"],
        )


def _runs(words: np.ndarray, size: int) -> set[bytes]:
    """All runs of ``size`` consecutive words."""
    return {words[k : k + size].tobytes() for k in range(len(words) - size + 1)}


def _aligned(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Similarity of the pairs that reach ``threshold``; words that a passage lacks cannot match, which settles most pairs."""
    for batch in batches:
        kept, shares = [], []
        for k, (p, i) in enumerate(zip(batch.column("passage"), batch.column("item"))):
            passage, item = np.frombuffer(p.as_py(), np.uint64), i.values.to_numpy().view(np.uint64)
            if np.isin(item, passage).sum() / len(item) < threshold or (len(item) < SHORT and item.tobytes() not in _runs(passage, len(item))):
                continue
            if (share := matched_words(passage, item) / len(item)) >= threshold:
                kept.append(k)
                shares.append(share)
        own = batch.select(["key", "item_id"]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(shares, pa.float64())], ["key", "item_id", "similarity"])


def rare_words(items: DataFrame, counts: DataFrame, threshold: float) -> DataFrame:
    """The rarest words of each item of which every copy holds one: item_row, word, length (of the item)."""
    lacking = F.floor(F.col("length") * (1 - threshold) + 1e-6)
    words = items.select("item_row", F.size("item").alias("length"), F.explode("item").alias("word")).join(counts, "word", "left")
    rank = F.row_number().over(Window.partitionBy("item_row").orderBy(F.coalesce("n", F.lit(0)), "word"))
    return words.withColumn("rank", rank).filter(F.col("rank") <= lacking + 1).select("item_row", "word", "length").distinct()


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """Pairs of documents and benchmark items that they hold: doc_id, item_id, similarity.

    ``similarity`` is the share of the item's words that the best alignment
    finds in the document; pairs reach ``threshold``. Items of fewer than five
    words must occur as a whole. Null and empty texts hold nothing and are held
    by nothing. Repeated rows give one pair.
    """
    spark, item_type = docs.sparkSession, benchmark.schema[item_col].dataType.simpleString()
    items = checkpointed(identified(benchmark, item_col, text_col).mapInArrow(_items, f"item_id {item_type}, item array<long>").filter(F.size("item") > 0).withColumn("item_row", F.monotonically_increasing_id()))
    named = identified(docs, id_col, text_col)
    every = spark.sparkContext.broadcast(word_table(items.select(F.explode("item").alias("word"), F.lit(1).alias("length"))))
    counts = named.mapInArrow(lambda b: _word_counts(b, every.value), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    seeds = checkpointed(rare_words(items, counts, threshold))
    sought = spark.sparkContext.broadcast(word_table(seeds))
    key = F.struct(F.xxhash64("passage").alias("one"), F.hash("passage").alias("two"))
    passages = checkpointed(named.mapInArrow(lambda b: _passages(b, sought.value), f"doc_id {named.schema['doc_id'].dataType.simpleString()}, passage binary, words array<long>").withColumn("key", key))
    distinct = passages.dropDuplicates(["key"])
    candidates = distinct.select("key", F.explode("words").alias("word")).join(seeds, "word").select("key", "item_row").distinct()
    pairs = candidates.join(items, "item_row").join(distinct.drop("words"), "key").select("key", "item_id", "passage", "item")
    aligned = pairs.mapInArrow(lambda b: _aligned(b, threshold), f"key struct<one:long,two:int>, item_id {item_type}, similarity double")
    return passages.select("doc_id", "key").join(aligned, "key").groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns. Ids may be null or repeat."""
    keyed = with_row_key(docs, id_col, text_col)
    leaks = leaked_items(keyed, benchmark, "__key", text_col=text_col).select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(leaks, "__key", "left_anti").drop("__key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return leaked_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
