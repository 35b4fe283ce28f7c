"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that can come
last in its encoding. An automaton with suffix links reports all vocabulary
tokens that end at a position; the one that is compatible with the last token
of the prefix before it is stored. Following the stored tokens back from the
end gives the ids. The work is linear in the length of a piece, however long.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.common import identified, text_slices, tokenizer_file

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A cut before a single space that a non-blank follows never falls inside a piece.
CUTS = regex.compile(r" (?=\S)")
#: Bytes that may begin a blank character; texts in bulk are not cut before a space and one of these.
BLANK_STARTS = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])
NEVER = 1 << 60
#: Words and pieces whose ids are remembered; those longer than MEMO_CHARS are not.
MEMO_SIZE, MEMO_CHARS = 800_000, 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary (content of a tokenizer JSON file)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        symbols = byte_symbols()
        plain = {name: "".join(chr(symbols[c]) for c in name) for name in spec["model"]["vocab"] if all(c in symbols for c in name)}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ids = {plain[name]: i for name, i in spec["model"]["vocab"].items() if name in plain and name not in self.special}
        self.bytes_of = {i: text.encode("latin-1") for text, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born = {i: -1 for i in ids.values()}
        self.fits: dict[int, bool] = {}
        usable = {i for text, i in ids.items() if len(text) == 1}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (ids[plain[x]] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            self.rank_of_pair[left, right] = rank
            whole = ids[self.text_of(left) + self.text_of(right)]
            if whole not in self.parts:
                self.parts[whole], self.born[whole] = (left, right), rank
        for whole, (left, right) in sorted(self.parts.items(), key=lambda x: self.born[x[0]]):
            if left in usable and right in usable and self.meets(left, right, self.born[whole]):
                usable.add(whole)
        self.matches = ahocorasick.Automaton()
        for i in usable:
            self.matches.add_word(self.text_of(i), (i, len(self.bytes_of[i])))
        self.matches.make_automaton()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        by_id = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)]
        self.token_data = np.frombuffer(b"".join(by_id), np.uint8)
        self.token_size = np.array([len(x) for x in by_id])

    def text_of(self, token: int) -> str:
        return self.bytes_of[token].decode("latin-1")

    def meets(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether merging leaves a boundary between the two tokens up to the merge ranked ``until``.

        The parts beside the boundary are traced back in time, latest merge
        first. The boundary falls if two parts that stood side by side have a
        merge that comes before either is absorbed by its own neighbour; of
        equal merges the leftmost comes first.
        """
        left_ends = right_ends = until
        while True:
            rank = self.rank_of_pair.get((left, right), NEVER)
            if rank < left_ends and (rank <= right_ends if right_ends != until else rank < until):
                return False
            if self.born[left] < 0 and self.born[right] < 0:
                return True
            if self.born[left] >= self.born[right] and self.born[left] >= 0:
                left_ends, left = self.born[left], self.parts[left][1]
            else:
                right_ends, right = self.born[right], self.parts[right][0]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece as 32-bit integers, by the last token of each of its prefixes."""
        text = piece.encode().decode("latin-1")
        last, fits = [-1] * (len(text) + 1), self.fits
        for end, (token, size) in self.matches.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            if size < end:
                pair = last[end - size] << 32 | token
                good = fits.get(pair)
                if good is None:
                    if len(fits) > MEMO_SIZE:
                        fits.clear()
                    good = fits[pair] = self.meets(last[end - size], token)
                if not good:
                    continue
            last[end] = token
        ids, end = array("I"), len(text)
        while end:
            ids.append(last[end])
            end -= len(self.bytes_of[last[end]])
        ids.reverse()
        return ids.tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of the text between two cuts; strings of special tokens inside it become those tokens."""
        found = []
        for part in self.split_special.split(word) if self.split_special else [word]:
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
                continue
            for piece in PIECES.findall(part):
                ids = self.pieces.get(piece)
                if ids is None:
                    ids = self.encode_piece(piece)
                    if len(piece) <= MEMO_CHARS:
                        if len(self.pieces) >= MEMO_SIZE:
                            self.pieces.clear()
                        self.pieces[piece] = ids
                found.append(ids)
        return b"".join(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one more entry than texts).

        Every distinct word is encoded once; null counts as empty.
        """
        words, edges = distinct_words(texts)
        found, known = [], self.words
        for word in words.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= MEMO_CHARS:
                    if len(known) >= MEMO_SIZE:
                        known.clear()
                    known[word] = ids
            found.append(ids)
        ids, ends = spread(np.frombuffer(b"".join(found), np.uint32), np.array([len(x) // 4 for x in found], np.int64), words.indices.to_numpy())
        return ids, ends[edges]

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[str]:
        """The texts of ids that ``encode`` returned."""
        data, ends = spread(self.token_data, self.token_size, ids)
        data, edges = data.tobytes(), ends[edges].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:])]


def distinct_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts cut into words that can be encoded apart, and the first word of each text (one more entry than texts)."""
    parts = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    data, edges = b"".join(parts), np.cumsum([0] + [len(x) for x in parts])
    raw = np.frombuffer(data, np.uint8)
    cuts = np.flatnonzero((raw[:-1] == 32) & ~BLANK_STARTS[raw[1:]])
    starts = np.sort(np.concatenate([edges, cuts]))
    starts = starts[np.append(True, np.diff(starts) > 0)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(starts, edges)


def spread(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ``chosen`` runs of ``values``, which holds runs of the given sizes; also returns the border of each."""
    own = sizes[chosen]
    edges = np.append(0, np.cumsum(own))
    return values[np.arange(edges[-1]) + np.repeat((np.cumsum(sizes) - sizes)[chosen] - edges[:-1], own)], edges


_CODECS: dict[str, BytePairCodec] = {}


def codec(content: str) -> BytePairCodec:
    """One codec for each vocabulary and Python worker."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(content)
    return _CODECS[key]


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    Columns: doc_id, ids (array of int), decoded. One row per input row; a null
    text counts as empty and has no ids. ``vocabulary`` is the path of a
    byte-level tokenizer JSON file, by default the one in $TOKENIZER_DIR.
    """
    named = identified(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for part in text_slices(batches):
            ids, edges = coder.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(coder.decode(ids, edges), pa.string())], ["doc_id", "ids", "decoded"])

    return named.mapInArrow(run, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for all documents."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet")).selectExpr(
        "doc_id",
        "cast(size(ids) as long) as n_tokens",
        "sha2(array_join(ids, ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )
