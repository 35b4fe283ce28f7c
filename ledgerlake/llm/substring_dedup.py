"""Remove passages that occur more than once in a corpus.

Every window of consecutive words has a minimiser: the least hash among its
short word n-grams. Neighbouring windows mostly share it, so they travel
together as one packed string (a super-k-mer) to the bucket of that minimiser,
where equal windows meet and sorting counts them exactly.

Two things keep a passage that a third of all documents quote from loading one
bucket. N-grams that are frequent in the corpus are chosen as minimisers only
where a window has no other, so windows that reach beyond the passage go
elsewhere. And a task sends a packed string twice at most: from its third
occurrence on, all its windows are known to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import Words, byte_table, identified, mixed, split_words, text_slices, window_hashes, word_hashes

TABLE = byte_table()
#: Words in the n-grams that serve as minimisers.
SEED_WORDS = 4
#: An n-gram is frequent if it makes up this share of all; there are 1 / FREQUENT such n-grams at most.
FREQUENT = 1e-5
BUCKET_BYTES = 16 << 20
#: Packed strings that a task remembers before it starts to count anew.
REMEMBERED = 500_000
BLOCKS = "bucket long, key_a array<long>, key_b array<long>, start array<int>, size array<int>, packed binary"
SPANS = "key_a long, key_b long, start int, stop int"


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each slice, the n-grams that reach the frequent share in it, and the number of all n-grams as entry 0."""
    for part in text_slices(batches):
        grams = window_hashes(word_hashes(split_words(part.column("text"), TABLE)), SEED_WORDS)
        found, counts = np.unique(grams, return_counts=True)
        often = counts >= max(2, FREQUENT * len(grams))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found[often], np.uint64(0)).view(np.int64)), pa.array(np.append(counts[often], len(grams)))], ["gram", "n"]
        )


def frequent_grams(texts: DataFrame) -> np.ndarray:
    """All n-grams with at least twice the frequent share, sorted; at most 1 / FREQUENT."""
    counted = texts.mapInArrow(_frequent, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    total = counted.filter("gram = 0").agg(F.sum("n")).first()[0] or 0
    often = counted.filter((F.col("gram") != 0) & (F.col("n") >= max(2, FREQUENT * total))).select("gram").toPandas()
    return np.sort(often["gram"].to_numpy(np.int64).view(np.uint64))


def minimisers(words: Words, size: int, frequent: np.ndarray) -> np.ndarray:
    """Minimiser of the window of ``size`` words that starts at each word, regardless of text borders."""
    order = window_hashes(word_hashes(words), min(SEED_WORDS, size))
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, order), len(frequent) - 1)
        order = (order >> np.uint64(1)) | ((frequent[at] == order).astype(np.uint64) << np.uint64(63))
    span, width = max(1, size - SEED_WORDS + 1), 1
    while width * 2 <= span:
        order, width = np.minimum(order[:-width], order[width:]), width * 2
    return np.minimum(order[: len(order) - (span - width)], order[span - width :])


def packed_runs(words: Words, size: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Super-k-mers: (text, first window, end of the windows, minimiser) of each."""
    if len(words) < size:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    least = minimisers(words, size, frequent)
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(len(owner)) + np.repeat(words.first[:-1] - (np.cumsum(counts) - counts), counts)
    new = np.ones(len(owner), bool)
    new[1:] = (least[window[1:]] != least[window[:-1]]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(owner)) - 1
    return owner[begin], window[begin], window[last] + 1 if len(begin) else begin, least[window[begin]]


def _pack(batches: Iterator[pa.RecordBatch], size: int, buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: dict[bytes, int] = {}
    task = TaskContext.get().partitionId() << 32
    packer = zstandard.ZstdCompressor(level=1)
    names = [x.split()[0] for x in BLOCKS.split(", ")]
    for number, part in enumerate(text_slices(batches)):
        words = split_words(part.column("text"), TABLE)
        owner, begin, end, least = packed_runs(words, size, frequent)
        raw, cuts = words.data.tobytes(), words.starts
        texts = [raw[a:b] for a, b in zip(cuts[begin].tolist(), cuts[end + size - 1].tolist())] if len(begin) else []
        if len(seen) > REMEMBERED:
            seen.clear()
        fresh = np.ones(len(texts), bool)
        for k, text in enumerate(texts):
            digest = xxhash.xxh3_128_digest(text)
            times = seen.get(digest, 0)
            fresh[k] = times < 2
            seen[digest] = times + 1
        key_a, key_b = (part.column(c).to_numpy()[owner] for c in ("key_a", "key_b"))
        start = begin - words.first[owner]
        bucket = (mixed(least) % np.uint64(buckets)).astype(np.int64)
        sent = np.flatnonzero(fresh)
        sent = sent[np.argsort(bucket[sent], kind="stable")]
        rows = []
        for own in np.split(sent, np.flatnonzero(np.diff(bucket[sent])) + 1):
            if len(own):
                chosen = [texts[k] for k in own.tolist()]
                rows.append((int(bucket[own[0]]), key_a[own], key_b[own], start[own], [len(t) for t in chosen], packer.compress(b"".join(chosen))))
        known = np.flatnonzero(~fresh)
        if len(known):  # these need no counting: size holds the words that they cover
            rows.append((int(mixed(np.array([task + number], np.uint64))[0] % np.uint64(buckets)), key_a[known], key_b[known], start[known], (end - begin)[known] + size - 1, None))
        kinds = [pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 2, pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*rows) if rows else [()] * 6, kinds)], names)


def repeated_windows(ids: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``windows`` (start positions in ``ids``) have an equal one; equal hashes are checked word by word."""
    hashes = window_hashes(mixed(ids.astype(np.uint64)), size)[windows]
    order = np.argsort(hashes)
    twin = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    left, right = order[twin], order[twin + 1]
    equal = np.ones(len(twin), bool)
    for k in range(size):
        equal &= ids[windows[left] + k] == ids[windows[right] + k]
    repeated = np.zeros(len(windows), bool)
    repeated[left[equal]] = repeated[right[equal]] = True
    if not equal.all():  # different windows share a hash: sort these by their words
        mixed_up = np.flatnonzero(np.isin(hashes, hashes[left[~equal]]))
        _, place, counts = np.unique(ids[windows[mixed_up, None] + np.arange(size)], axis=0, return_inverse=True, return_counts=True)
        repeated[mixed_up] = counts[place.reshape(-1)] > 1
    return repeated


def _count(table: pa.Table, size: int) -> pa.Table:
    """Spans of words that repeated windows of one bucket cover, in word positions of their texts."""
    known = table.filter(pa.compute.is_null(table.column("packed")))
    table = table.filter(pa.compute.is_valid(table.column("packed")))
    flat = lambda t, c: np.concatenate([x.values.to_numpy() for x in t.column(c)] or [np.empty(0, np.int64)])
    spans = [[flat(known, "key_a"), flat(known, "key_b"), flat(known, "start"), flat(known, "start") + flat(known, "size")]]
    if table.num_rows:
        data = b"".join(zstandard.decompress(x.as_py()) for x in table.column("packed"))
        key_a, key_b, start, sizes = (flat(table, c) for c in ("key_a", "key_b", "start", "size"))
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
        offsets = np.concatenate([[0], ends])
        words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        ids = words.dictionary_encode().indices.to_numpy()
        first = np.searchsorted(offsets, np.concatenate([[0], np.cumsum(sizes)]))
        counts = np.diff(first) - size + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = np.flatnonzero(repeated_windows(ids, first[owner] + place, size))
        if len(hit):
            cuts = np.flatnonzero((np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)) + 1
            begin, last = hit[np.append(0, cuts)], hit[np.append(cuts, len(hit)) - 1]
            own = owner[begin]
            spans.append([key_a[own], key_b[own], start[own] + place[begin], start[own] + place[last] + size])
    key_a, key_b, start, stop = (np.concatenate(c) for c in zip(*spans))
    return pa.table({"key_a": key_a.astype(np.int64), "key_b": key_b.astype(np.int64), "start": start.astype(np.int32), "stop": stop.astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = split_words(part.column("text"), TABLE)
        change = np.zeros(len(words) + 1, np.int64)
        for base, spans in zip(words.first.tolist(), part.column("spans")):
            if spans.is_valid and len(spans.values):
                np.add.at(change, base + spans.values.field("start").to_numpy(), 1)
                np.add.at(change, base + spans.values.field("stop").to_numpy(), -1)
        kept = np.cumsum(change)[:-1] == 0
        sizes = np.diff(words.starts)
        raw = words.data[np.repeat(kept, sizes)].tobytes()
        byte_edges = np.concatenate([[0], np.cumsum(sizes * kept)])[words.first]
        word_edges = np.concatenate([[0], np.cumsum(kept)])[words.first]
        n_words = np.diff(words.first)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n_words), pa.array(n_words - np.diff(word_edges)), pa.array([raw[a : max(a, b - 1)].decode() for a, b in zip(byte_edges.tolist(), byte_edges[1:].tolist())], pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35) -> DataFrame:
    """Drop every word that a repeated window of ``size`` words covers.

    A window is repeated if the same words start anywhere else in the corpus,
    the same text included; this is judged on the input, so all copies go.
    Columns: doc_id, n_words, n_removed, kept_text (kept words joined by one
    space). One row per input row; null and empty texts have no words, and
    repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    named = identified(docs, id_col, text_col).withColumns({"key_a": F.xxhash64("doc_id", "text"), "key_b": F.xxhash64("text", "doc_id")})
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * total // BUCKET_BYTES
    shared = spark.sparkContext.broadcast(frequent_grams(named.select("text")))
    blocks = named.select("text", "key_a", "key_b").mapInArrow(lambda b: _pack(b, size, buckets, shared.value), BLOCKS)
    spans = blocks.groupBy("bucket").applyInArrow(lambda table: _count(table, size), SPANS)
    per_text = spans.groupBy("key_a", "key_b").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    joined = named.join(per_text, ["key_a", "key_b"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because their passage is repeated, and a digest of what is left."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
