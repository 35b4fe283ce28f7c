"""Document quality from learned subword embeddings.

A document is the average of learned vectors of its hashed words, word pairs
and character n-grams; a softmax layer turns the average into a label. Vectors
and layer are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlake.llm.common import SMALL_SLICE_BYTES, byte_table, mixed, split_words, text_slices, word_hashes

BUCKET_BITS = 16
#: Lengths in bytes of the character n-grams; they may cross word borders but not texts.
GRAMS = (2, 4)


def feature_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed words, word pairs, then n-grams of each length: (features, start, end), text ``d`` owning features ``start[d]`` up to ``end[d]``.

    Case is kept, since shouting is a sign of quality. A word that follows
    itself gives the same pair whatever the word, so repetition is learned once
    for all words.
    """
    words = split_words(texts, byte_table())
    shift = np.uint64(64 - BUCKET_BITS)
    hashes = word_hashes(words)
    yield (hashes >> shift).astype(np.uint16), words.first[:-1], words.first[1:]
    with np.errstate(over="ignore"):
        pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])
    pairs[hashes[:-1] == hashes[1:]] = 0
    begin = np.minimum(words.first[:-1], len(pairs))
    yield (pairs >> shift).astype(np.uint16), begin, np.maximum(words.first[1:] - 1, begin)
    edges, code = words.starts[words.first], np.zeros(len(words.data) + 1, np.uint64)
    for size in range(1, max(GRAMS) + 1):
        code = code[:-1] * np.uint64(256) + words.data[size - 1 :]
        if size in GRAMS:
            with np.errstate(over="ignore"):
                found = (code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size) * np.uint64(0xD6E8FEB86659FD93)) >> shift
            yield found.astype(np.uint16), np.minimum(edges[:-1], len(found)), np.maximum(edges[1:] - size + 1, np.minimum(edges[:-1], len(found)))


@dataclass
class QualityModel:
    """``margins[f]`` is what feature ``f`` adds to the log-odds of label 1: its vector times the difference of the softmax rows."""

    margins: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; one without words gets that of the bias alone."""
        total, number = np.zeros(len(texts)), np.zeros(len(texts))
        for found, start, end in feature_runs(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.margins[found])])
            total += sums[end] - sums[start]
            number += end - start
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -500, 500)))


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int], size: int = 16, epochs: int = 10, rate: float = 1.0, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer to documents given as (distinct features, their shares of the document).

    Should the steps overshoot and the values grow without end, training starts
    anew at half the rate.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (2, size)).astype(np.float32), np.zeros(2, np.float32)
    order = np.concatenate([rng.permutation(len(documents)) for _ in range(epochs)])
    with np.errstate(over="ignore", invalid="ignore"):
        for step, k in enumerate(order):
            ids, shares = documents[k]
            mean = shares @ vectors[ids]
            now = np.float32(rate * (1 - step / len(order)))
            odds = layer @ mean + bias
            odds = np.exp(odds - odds.max())
            wrong = odds / odds.sum()
            wrong[labels[k]] -= 1
            pull = wrong @ layer
            layer -= now * np.outer(wrong, mean)
            bias -= now * wrong
            vectors[ids] -= now * pull
    if not np.isfinite(vectors).all():
        return train(documents, labels, size, epochs, rate / 2, seed)
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def _featurised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, max_bytes=SMALL_SLICE_BYTES):
        runs = list(feature_runs(part.column("text")))
        each = [np.unique(np.concatenate([f[s[d] : e[d]] for f, s, e in runs]), return_counts=True) for d in range(part.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array([x.tobytes() for x, _ in each], pa.binary()), pa.array([n.astype("<u4").tobytes() for _, n in each], pa.binary())],
            ["label", "features", "counts"],
        )


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_docs: int = 3000) -> QualityModel:
    """Train on ``sample_docs`` labelled documents at most, picked by the hash of their id.

    The bound is what lets the model be fitted in the driver; whole texts are
    used. Labels that are null or name no document are passed over; without
    any labelled document the model scores every text 0.5.
    """
    named = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    picked = named.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_docs)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text").mapInArrow(_featurised, "label int, features binary, counts binary")
    rows = sorted((bytes(r.features), bytes(r.counts), r.label) for r in found.limit(2 * sample_docs).collect())
    documents = [(np.frombuffer(f, np.uint16), np.frombuffer(n, "<u4")) for f, n, _ in rows]
    return train([(f, (n / max(1, n.sum())).astype(np.float32)) for f, n in documents], [r[2] for r in rows])


def score_batch(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """``model.score`` slice by slice, so that its memory does not depend on the number of texts."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return np.concatenate([np.empty(0), *(model.score(part.column(0)) for part in text_slices([batch], max_bytes=SMALL_SLICE_BYTES))])


def scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column function that scores whole texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(score_batch(shared.value, column))

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learned_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Score function fitted to the labels that are not held out."""
    return scorer(docs.sparkSession, fit_quality(docs, labels.filter(~held_out())))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    score = learned_scorer(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
