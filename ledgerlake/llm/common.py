"""Helpers shared by the text operators: checkpoints, word splitting, hashing.

Python code in tasks works on slices of a few megabytes of text, so its memory
does not depend on how many rows Spark puts into one Arrow batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import work_dir

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = (32, 9, 10, 11, 12, 13)
SLICE_BYTES = 4 << 20
#: For work that gives a result per text and keeps nothing per slice: hashing takes some 60 bytes of memory for each byte of a slice.
SMALL_SLICE_BYTES = 1 << 20


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage through the shared checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def identified(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """The columns an operator needs, under fixed names; other columns of the input cannot clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *[F.col(c) for c in others])


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``__key``, which names a row even where ids are null or repeat: its id and two hashes of its text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn("__key", F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text).alias("one"), F.hash(text).alias("two")))


def tokenizer_file(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; by default ``name`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Zero-copy slices of about ``max_bytes`` of text each; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            limit = (sizes[start - 1] if start else 0) + max_bytes
            stop = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """The words of several texts in one buffer, each followed by one space.

    Word ``i`` is ``data[starts[i]:starts[i + 1] - 1]``; text ``d`` holds the
    words ``first[d]`` up to ``first[d + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def byte_table(lower: bool = False, separators: tuple[int, ...] = BLANKS) -> np.ndarray:
    """Byte map that turns separators into spaces and, if asked, A-Z into a-z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 32
    return table


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Split every text at the bytes that ``table`` maps to a space; null counts as empty."""
    parts = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    raw = table[np.frombuffer(b" ".join(parts) + b" ", np.uint8)]
    offsets = np.cumsum([0] + [len(x) + 1 for x in parts])
    blank = raw == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    first = np.searchsorted(np.flatnonzero(keep & blank), offsets)
    data = raw[keep]
    return Words(data, np.concatenate([[0], np.flatnonzero(data == 32) + 1]), first)


def _random_words(n: int, seed: int) -> np.ndarray:
    """The first ``n`` values of the SplitMix64 sequence of ``seed``."""
    with np.errstate(over="ignore"):
        return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads every input bit over all output bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, computed for the whole buffer at once."""
    if not len(words):
        return np.empty(0, np.uint64)
    sizes = np.diff(words.starts)
    place = np.arange(len(words.data)) - np.repeat(words.starts[:-1], sizes)
    with np.errstate(over="ignore"):
        terms = _random_words(256, 7)[words.data] * (_random_words(int(sizes.max()), 11) | np.uint64(1))[place]
        return mixed(np.add.reduceat(terms, words.starts[:-1]))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive 64-bit values, from running sums of a polynomial."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        powers, inverse = (np.cumprod(np.full(len(values), x % 2**64, np.uint64)) for x in (base, pow(base, -1, 2**64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
        return mixed((sums[size:] - sums[:-size]) * inverse[: len(values) - size + 1])
