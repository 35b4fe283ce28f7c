"""Pack token ids into training sequences without changing their order.

The ids of consecutive documents form one stream. Dynamic programming chooses
where to cut it into sequences, so that padding and penalties for cuts inside
documents are least in all. The best start of a full-length sequence comes from
a monotone queue over the stops within reach, so the work is linear in the stops.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.bpe import byte_symbols, spread
from ledgerlake.llm.common import byte_table, identified, split_words, text_slices, tokenizer_file

WORD_END = "</w>"
SENTENCE_ENDS, CLOSERS = tuple(".!?…。！？"), "\"')]}»”’」"
SLICE_BYTES = 24 << 20
MEMO_SIZE = 1_500_000


@dataclass(frozen=True)
class Costs:
    """What a sequence and its end cost, in padding tokens."""

    sequence: int = 32
    sentence_end: int = 16
    inside_sentence: int = 64
    #: Sentences longer than this many tokens have a stop at every such step.
    step: int = 64


class WordIds:
    """Encodes texts with a tokenizer that drops white space, asking it once for each distinct word."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary, symbols = self.tokenizer.get_vocab(), byte_symbols()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.ends_sentence = np.zeros(len(self.token_bytes), bool)
        for token, i in vocabulary.items():
            text = token.removesuffix(WORD_END)
            self.token_bytes[i] = len(text)
            if token != text and all(c in symbols for c in text):
                self.ends_sentence[i] = bytes(symbols[c] for c in text).decode("utf-8", "replace").rstrip(CLOSERS).endswith(SENTENCE_ENDS)
        self.words, self.sizes, self.ids = pa.array([], pa.large_string()), np.empty(0, np.int64), np.empty(0, np.uint32)

    def ask(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word and all ids. Every word ends in its one space.

        The words are encoded as running text; the bytes that each token stands
        for tell where a word's ids end. Words that hold special tokens or
        blanks of other kinds upset this count and are encoded one by one.
        """
        text = "".join(words)
        ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        plain = np.frombuffer(self.tokenizer.normalizer.normalize_str(text).encode(), np.uint8)
        lengths = np.diff(np.flatnonzero(plain == 32), prepend=-1) - 1
        covered = np.cumsum(self.token_bytes[ids])
        if len(lengths) == len(words) and "<|" not in text and covered[-1] == lengths.sum():
            return np.diff(np.searchsorted(covered, np.cumsum(lengths)) + 1, prepend=0), ids
        found = [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        return np.array([len(x) for x in found], np.int64), np.concatenate([np.array(x, np.uint32) for x in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one more entry than texts)."""
        split = split_words(texts, byte_table())
        words = pa.Array.from_buffers(pa.large_string(), len(split), [None, pa.py_buffer(split.starts.astype(np.int64)), pa.py_buffer(split.data)]).dictionary_encode()
        place = pc.fill_null(pc.index_in(words.dictionary, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            asked = words.dictionary.take(pa.array(new))
            found = [self.ask(asked.slice(k, 2000).to_pylist()) for k in range(0, len(new), 2000)]
            place[new] = len(self.sizes) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, asked])
            self.sizes = np.concatenate([self.sizes, *[x[0] for x in found]])
            self.ids = np.concatenate([self.ids, *[x[1] for x in found]])
        out, ends = spread(self.ids, self.sizes, place[words.indices.to_numpy()])
        if len(self.sizes) > MEMO_SIZE:  # go on with the words of these texts alone
            self.ids, _ = spread(self.ids, self.sizes, place)
            self.words, self.sizes = words.dictionary, self.sizes[place]
        return out, ends[split.first]


_ENCODERS: dict[str, WordIds] = {}


def word_ids(content: str) -> WordIds:
    """One encoder for each vocabulary and Python worker."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordIds(content)
    return _ENCODERS[key]


def stops(doc_edges: np.ndarray, ends_sentence: np.ndarray, length: int, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a sequence may end, zero included, and the cost of each.

    These are the ends of documents and sentences, every ``step`` tokens inside
    a longer sentence, and every token of the last ``length``.
    """
    total = int(doc_edges[-1])
    cost = np.full(total + 1, -1, np.int32)
    cost[max(0, total - length) :] = costs.inside_sentence
    cost[np.flatnonzero(ends_sentence) + 1] = costs.sentence_end
    cost[doc_edges] = 0
    at, step = np.flatnonzero(cost >= 0), min(costs.step, length)
    more = (np.diff(at) - 1) // step
    inner = np.repeat(at[:-1], more) + step * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    cost[inner] = costs.inside_sentence
    at = np.flatnonzero(cost >= 0)
    return at, cost[at] + costs.sequence


def best_cuts(at: np.ndarray, cost: np.ndarray, length: int) -> np.ndarray:
    """The stops, first and last included, at which cutting costs least.

    A sequence of ``s`` tokens has ``length - s`` tokens of padding, or none if
    ``s`` is a power of two. Neighbouring stops are at most ``length`` apart.
    """
    ends, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in (1 << k for k in range(length.bit_length()) if 1 << k < length):
        place = np.searchsorted(at, at - size)
        hit = np.flatnonzero(at[place] == at - size)
        ends.append(hit)
        starts.append(place[hit])
    order = np.argsort(np.concatenate(ends), kind="stable")
    unpadded = np.concatenate(starts)[order].tolist()
    first = np.searchsorted(np.concatenate(ends)[order], np.arange(len(at) + 1)).tolist()
    position, cost = at.tolist(), cost.tolist()
    least, source = [0], [0]
    keys, queue, head = [0], [0], 0  # least cost plus position, rising along the queue
    for j in range(1, len(position)):
        here = position[j]
        while position[queue[head]] < here - length:
            head += 1
        start, best = queue[head], keys[head] + length - here
        for i in unpadded[first[j] : first[j + 1]]:
            if least[i] < best:
                start, best = i, least[i]
        best += cost[j]
        least.append(best)
        source.append(start)
        while len(keys) > head and keys[-1] >= best + here:
            keys.pop()
            queue.pop()
        keys.append(best + here)
        queue.append(j)
    cuts, j = [len(position) - 1], len(position) - 1
    while j:
        j = source[j]
        cuts.append(j)
    return at[cuts[::-1]]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    length: int = 4096,
    end_id: int = 2,
    costs: Costs = Costs(),
) -> DataFrame:
    """Sequences of at most ``length`` tokens, as the pieces of documents that they hold.

    Columns: doc_id, start (ids of the document before the piece), ids (the
    piece as little-endian unsigned 32-bit integers), doc_tokens, sequence_id,
    offset (of the piece in its sequence). Every id lies in exactly one piece.

    ``end_id`` closes each document; a null text counts as empty and has only
    that id. Rows keep their order, and each partition is packed on its own in
    slices of some megabytes, so nothing is shuffled and a lost task is simply
    run again. Rows that share an id are packed apart. ``vocabulary`` is the path
    of a tokenizer JSON file with word ends, by default the one in $TOKENIZER_DIR.
    """
    named = identified(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file(vocabulary, "word_bpe_49k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = word_ids(shared.value), TaskContext.get().partitionId() << 40
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, edges = encoder.encode(part.column("text"))
            ids = np.insert(ids, edges[1:], end_id).astype("<u4")
            edges = edges + np.arange(len(edges))
            cuts = best_cuts(*stops(edges, encoder.ends_sentence[ids], length, costs), length)
            borders = np.union1d(edges, cuts)
            begin = borders[:-1]
            own, place = np.searchsorted(edges, begin, "right") - 1, np.searchsorted(cuts, begin, "right") - 1
            pieces = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((borders * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(own)), pa.array(begin - edges[own]), pieces, pa.array(np.diff(edges)[own]), pa.array(sequence + place), pa.array(begin - cuts[place])],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts) - 1

    return named.mapInArrow(run, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of all documents in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
