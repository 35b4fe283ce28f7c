"""Token ids in compact binary files with random access to single documents.

A file holds one zstandard frame per document. All frames share a dictionary
that was trained on serialized id arrays, which is what makes short documents
compress; each file names that dictionary by its SHA-256.

Layout (little-endian): 8 bytes MAGIC, 32 bytes dictionary hash, the frames,
then the index (frame ends, token counts, document ids as 64-bit integers,
one byte per document that is 1 for a null id), and last the number of
documents and the position of the index as 64-bit integers.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.bpe import distinct_words, spread
from ledgerlake.llm.common import identified, shuffle_partitions, text_slices, tokenizer_file
from ledgerlake.session import new_run_dir

MAGIC = b"TOKIDS01"
HEAD = len(MAGIC) + 32
DICTIONARY = "dictionary.zdict"
MEMO_SIZE = 1_500_000
#: Larger slices hold fewer distinct words in all.
SLICE_BYTES = 24 << 20


class WordEncoder:
    """Encodes texts with the tokenizers library, asking it once for each distinct word.

    Texts are cut before single spaces that a non-blank follows. No token
    spans such a cut, so the ids of the parts joined are those of the text.
    The ids of ``MEMO_SIZE`` words are remembered. For byte-level vocabularies.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.token_bytes = np.zeros(max([*self.tokenizer.get_vocab().values(), *special]) + 1, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = special.get(i, len(token))
        self.words, self.sizes, self.ids = pa.array([], pa.large_string()), np.empty(0, np.int64), np.empty(0, np.uint32)

    def ask(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order in which the words were encoded, number of ids of each in that order, and all ids.

        Words that begin at a cut are joined to running text again; the bytes
        that each token stands for tell where a word's ids end.
        """
        texts = words.to_pylist()
        at_cut = np.array([w[:1] == " " and not w[1:2].isspace() and len(w) > 1 for w in texts], bool)
        inner, others = np.flatnonzero(at_cut), np.flatnonzero(~at_cut)
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)[inner]
        found = [self.tokenizer.encode("".join([texts[k] for k in own.tolist()]), add_special_tokens=False).ids for own in np.split(inner, range(2000, len(inner), 2000))]
        ids = np.concatenate([np.array(x, np.uint32) for x in found])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(lengths)) + 1
        rest = [x.ids for x in self.tokenizer.encode_batch([texts[k] for k in others.tolist()], add_special_tokens=False)]
        sizes = np.concatenate([np.diff(np.append(0, ends)), np.array([len(x) for x in rest], np.int64)])
        return np.concatenate([inner, others]), sizes, np.concatenate([ids, *[np.array(x, np.uint32) for x in rest]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one more entry than texts)."""
        words, edges = distinct_words(texts)
        place = pc.fill_null(pc.index_in(words.dictionary, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        order, sizes, ids = self.ask(words.dictionary.take(pa.array(new)))
        asked = words.dictionary.take(pa.array(new[order]))
        place[new[order]] = len(self.sizes) + np.arange(len(sizes))
        sizes, ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        if len(sizes) > MEMO_SIZE:  # go on with the words of these texts alone
            self.words, self.sizes, self.ids = words.dictionary, sizes[place], spread(ids, sizes, place)[0]
        else:
            self.words, self.sizes, self.ids = pa.concat_arrays([self.words, asked]), sizes, ids
        out, ends = spread(ids, sizes, place[words.indices.to_numpy()])
        return out, ends[edges]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(content: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(content)
    return _ENCODERS[key]


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for id arrays; of too few samples, their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) + bytes(8))[-size:]


def pack(documents: list[tuple[int | None, int, bytes]], dictionary: bytes) -> bytes:
    """One file of (document id, number of ids, frame) entries."""
    ends = HEAD + np.cumsum([len(x[2]) for x in documents], dtype="<i8")
    index = [ends, np.array([x[1] for x in documents], "<i8"), np.array([x[0] or 0 for x in documents], "<i8"), np.array([x[0] is None for x in documents], "u1")]
    at = int(ends[-1]) if len(documents) else HEAD
    return b"".join([MAGIC, hashlib.sha256(dictionary).digest(), *(x[2] for x in documents), *(x.tobytes() for x in index), struct.pack("<qq", len(documents), at)])


@dataclass
class TokenFile:
    """Reader of one file's content; ``document`` unpacks a single document."""

    content: bytes
    dictionary: bytes

    def __post_init__(self):
        if self.content[: len(MAGIC)] != MAGIC or self.content[len(MAGIC) : HEAD] != hashlib.sha256(self.dictionary).digest():
            raise ValueError("not a token file, or written with another dictionary")
        n, at = struct.unpack("<qq", self.content[-16:])
        self.ends, self.counts, self.ids = np.frombuffer(self.content, "<i8", 3 * n, at).reshape(3, n)
        self.unnamed = np.frombuffer(self.content, "u1", n, at + 24 * n)
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(self.dictionary))

    def __len__(self) -> int:
        return len(self.ends)

    def document(self, k: int) -> np.ndarray:
        start = int(self.ends[k - 1]) if k else HEAD
        return np.frombuffer(self.unpacker.decompress(self.content[start : int(self.ends[k])]), "<u4")


def full_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of its file system, as Spark resolves it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") and uri.startswith("file:") else uri


def _sample(named: DataFrame, size: int, content: str, end_id: int) -> list[bytes]:
    """Id arrays of ``size`` documents, picked by the hash of their id."""
    picked = named.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).distinct()
    texts = named.join(F.broadcast(picked), "doc_id").select(F.substring(F.coalesce("text", F.lit("")), 1, 20_000)).limit(2 * size)
    ids, edges = word_encoder(content).encode(pa.array([r[0] for r in texts.collect()], pa.string()))
    return [np.append(ids[a:b], end_id).astype("<u4").tobytes() for a, b in zip(edges, edges[1:])]


def write_token_files(
    docs: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    end_id: int = 2,
    sample_docs: int = 1000,
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Encode every whole text and write the ids to ``folder`` in ascending order of document id.

    ``end_id`` closes each document; a null text counts as empty and has only
    that id. The dictionary is trained on at most ``sample_docs`` documents
    (their first 20,000 characters); every document is written. Files hold
    about ``file_bytes``. Returns the list of files: file, n_docs, n_tokens;
    file names sort in document order. A task that is run again replaces its
    files by equal ones, so a lost executor does no harm.
    """
    spark = docs.sparkSession
    named = identified(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    content = tokenizer_file(vocabulary)
    dictionary = train_dictionary(_sample(named, sample_docs, content, end_id))
    target = full_uri(spark, folder)
    store, base = fs.FileSystem.from_uri(target)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/{DICTIONARY}") as f:
        f.write(dictionary)
    shared = spark.sparkContext.broadcast((content, dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, dictionary = shared.value
        store, base = fs.FileSystem.from_uri(target)
        encoder, end = word_encoder(content), np.array([end_id], "<u4").tobytes()
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        waiting, size, number = [], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"ids-{TaskContext.get().partitionId():06d}-{number:06d}.tok"
            unfinished = f"{base}/_{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as f:
                f.write(pack(waiting, dictionary))
            store.move(unfinished, f"{base}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(waiting)], "n_tokens": [sum(x[1] for x in waiting)]})

        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, edges = encoder.encode(part.column("text"))
            ids, edges = ids.astype("<u4").tobytes(), (edges * 4).tolist()
            for doc_id, begin, stop in zip(part.column("doc_id").to_pylist(), edges, edges[1:]):
                frame = packer.compress(ids[begin:stop] + end)
                waiting.append((doc_id, (stop - begin) // 4 + 1, frame))
                size += len(frame) + 25
                if size >= file_bytes:
                    yield flush()
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield flush()

    ordered = named.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "file string, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    dictionary = bytes(spark.read.format("binaryFile").load(f"{folder}/{DICTIONARY}").first()["content"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                file = TokenFile(content, dictionary)
                yield pa.RecordBatch.from_pydict(
                    {
                        "file": [path.rsplit("/", 1)[-1]] * len(file),
                        "doc_id": pa.array(file.ids, mask=file.unnamed.astype(bool)),
                        "before": np.cumsum(file.counts) - file.counts,
                        "n_tokens": file.counts,
                        "ids_crc32": pa.array([zlib.crc32(file.document(k).tobytes()) for k in range(len(file))], pa.int64()),
                    }
                )

    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder).select("path", "content")
    documents = stored.mapInArrow(unpack, "file string, doc_id long, before long, n_tokens long, ids_crc32 long")
    files = spark.read.parquet(f"{folder}/files")
    earlier = F.coalesce(F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return documents.join(files.select("file", earlier.alias("offset")), "file").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a new folder under spark.checkpoint.dir and read them back."""
    target = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target)
    return read_token_files(spark, target)
