"""Likelihood of texts under a hierarchical Pitman-Yor language model.

Every word is predicted from the word before it. Each preceding word has a
restaurant of its own, whose dishes are the words that follow it. All of them
share one parent, the restaurant of single words: a table that a word takes
after some other word is one customer there. New dishes of the parent come from
a spelling model: restaurants for contexts of two letters, which share parents
for one letter and for none. Gibbs sweeps seat all customers anew, each given
the rest of the hierarchy as the sweep before left it, and the predictive
probabilities of the sweeps are averaged. Words that training never saw count as
one further word: its probability is that of a new dish times the share of
spellings that are no known word.

Words and word pairs meet their counts in buckets: a slice of some megabytes of
text asks each bucket once for every distinct one it holds, so frequent ones cost
one entry per slice and not one per occurrence. A pair travels as 40 bits of its
hash beside its bucket; the size of buckets is fixed, so about one pair in a
million shares its count with another, however large the corpus.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.common import Words, byte_table, checkpointed, identified, mixed, split_words, text_slices, word_hashes

TABLE = byte_table(lower=True)
#: The end of a text is a token of its own; no word can hold a line feed.
END = b"\n "
BUCKET_BYTES = 16 << 20
STRENGTH = 1.0
SWEEPS, AVERAGED = 4, 3
#: Seatings of the word pairs: the first gives every pair one table, each later one follows from the one before.
PAIR_SEATINGS = 2
KEY_BYTES = 5
#: Zstandard level of all that is stored or sent.
LEVEL = 6
#: A bucket of words: training counts, where the words of each slice stand, and for every seating of the word pairs
#: the customers of each word as a dish, the tables in its own restaurant and its chance.
MENU_DDL = "bucket long, words binary, counts binary, n long, v long, slices array<long>, places array<binary>, customers array<binary>, tables array<binary>, chances array<binary>"
_BLOBS = pa.list_(pa.binary())
MENU = pa.schema(
    [("bucket", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("n", pa.int64()), ("v", pa.int64()), ("slices", pa.list_(pa.int64()))]
    + [("places", _BLOBS), ("customers", _BLOBS), ("tables", _BLOBS), ("chances", _BLOBS)]
)
#: Word pairs of a slice: their corpus counts, those that can be seated in several ways, and the first seating.
COUNTED_DDL = "slice long, totals binary, shared array<binary>, seated array<struct<bucket:bigint,inside:binary,served:binary>>, once long, twice long"
_SEATED = pa.list_(pa.struct([("bucket", pa.int64()), ("inside", pa.binary()), ("served", pa.binary())]))
COUNTED = pa.schema([("slice", pa.int64()), ("totals", pa.binary()), ("shared", _BLOBS), ("seated", _SEATED), ("once", pa.int64()), ("twice", pa.int64())])
ANSWER = pa.schema([("slice", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary()), ("tables", _BLOBS), ("chances", _BLOBS)])


def packed(values: np.ndarray, kind: str) -> bytes:
    """Compressed numbers; bytes of equal rank stand together, as the upper ones are mostly equal."""
    plain = np.ascontiguousarray(values, kind).view(np.uint8)
    return zstandard.compress(plain.reshape(-1, np.dtype(kind).itemsize).T.tobytes(), LEVEL)


def unpacked(content: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffle files that no plan refers to any more; it does so when the driver collects garbage."""
    gc.collect()
    spark._jvm.System.gc()


def word_ids(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Exact number of every word in ``data`` (each ends with a space), counted by first appearance, and the word ends."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words.dictionary_encode().indices.to_numpy(), ends


def first_places(ids: np.ndarray) -> np.ndarray:
    """Where each number appears first; numbers run from 0 without gaps."""
    out = np.empty(int(ids.max()) + 1 if len(ids) else 0, np.int64)
    out[ids[::-1]] = np.arange(len(ids))[::-1]
    return out


def chosen_words(data: bytes, ends: np.ndarray, chosen: np.ndarray) -> bytes:
    return b"".join([data[a:b] for a, b in zip(np.append(0, ends)[chosen].tolist(), ends[chosen].tolist())])


def seat(counts: np.ndarray, weight: np.ndarray, discount: float, draw: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Tables that ``counts`` customers of each dish take, seated one after the other.

    ``weight`` is the pull of a new table: the restaurant's share for new
    dishes times the parent's probability. Once k customers sit, the next k / 8
    are seated together, as the odds hardly change among them. ``draw`` takes the
    places of the dishes, their customers to seat and the odds, and returns the new tables.
    """
    tables, seated = np.minimum(counts, 1), 1
    live = np.flatnonzero(counts > seated)
    while len(live):
        group = max(1, seated // 8)
        odds = weight[live] / (weight[live] + seated - discount * tables[live])
        tables[live] += draw(live, np.minimum(counts[live] - seated, group), odds)
        seated += group
        live = live[counts[live] > seated]
    return tables


def random_draw(rng: np.random.Generator) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    return lambda live, customers, odds: rng.binomial(customers, odds)


def repeatable_draw(weight: np.ndarray, seed: int) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Draws that follow from the weight of a dish, so that all slices which hold a word pair seat it alike."""
    state = mixed(np.ascontiguousarray(weight, np.float64).view(np.uint64) + np.uint64(seed))

    def draw(live: np.ndarray, customers: np.ndarray, odds: np.ndarray) -> np.ndarray:
        state[live] = mixed(state[live] + np.uint64(0x9E3779B97F4A7C15))
        return (customers * odds + (state[live] >> np.uint64(11)) / 2.0**53).astype(np.int64)

    return draw


def fitted_discount(once: float, twice: float) -> float:
    """Discount from the numbers of dishes seen once and twice."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))


@dataclass
class Spelling:
    """Probability of each next byte: ``chance[row[context]]`` for the two bytes before it."""

    row: np.ndarray
    chance: np.ndarray

    def log_words(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Natural log-probability of every word with its closing space."""
        if not len(ends):
            return np.empty(0)
        context, letters = contexts(data, ends)
        return np.add.reduceat(np.log(self.chance[self.row[context], letters].astype(np.float64)), np.append(0, ends[:-1]))


def contexts(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bytes before each byte as one number, and the bytes; a word starts after two spaces."""
    letters = np.frombuffer(data, np.uint8)
    before = np.concatenate([[32, 32], letters]).astype(np.int64)
    before_two = before[:-2].copy()
    before_two[np.append(0, ends[:-1])] = 32
    return before_two * 256 + before[1:-1], letters


def learn_spelling(context: np.ndarray, letter: np.ndarray, counts: np.ndarray, rng: np.random.Generator, sweeps: int = 3) -> Spelling:
    """Seat the customers of the spelling model, from the longest contexts to none, and return its predictions."""
    near = np.bincount(context, minlength=1).nonzero()[0]
    row = np.full(1 << 16, -1)
    row[near] = np.arange(len(near))
    sizes = [(len(near), row[context]), (256, context % 256), (1, np.zeros(len(context), np.int64))]
    chances = [np.full((n, 256), 1 / 256) for n, _ in sizes]
    for _ in range(sweeps):
        customers, seats = np.zeros((len(near), 256), np.int64), []
        np.add.at(customers, (sizes[0][1], letter), counts)
        for level in range(3):
            parent = [lambda: chances[1][near % 256], lambda: chances[2], lambda: np.full((1, 256), 1 / 256)][level]()
            discount = fitted_discount((customers == 1).sum(), (customers == 2).sum())
            tables = np.minimum(customers, 1)
            pull = (STRENGTH + discount * tables.sum(1, keepdims=True)) * parent
            tables = seat(customers.ravel(), np.broadcast_to(pull, customers.shape).ravel(), discount, random_draw(rng)).reshape(customers.shape)
            seats.append((customers, tables, discount))
            if level == 0:
                customers = np.zeros((256, 256), np.int64)
                np.add.at(customers, near % 256, tables)
            else:
                customers = tables.sum(0, keepdims=True)
        parent = np.full((1, 256), 1 / 256)
        for level in (2, 1, 0):
            customers, tables, discount = seats[level]
            parent = parent if level else parent[near % 256]
            fresh = STRENGTH + discount * tables.sum(1, keepdims=True)
            chances[level] = parent = (customers - discount * tables + fresh * parent) / (STRENGTH + customers.sum(1, keepdims=True))
    unseen = np.flatnonzero(row < 0)
    row[unseen] = len(near) + unseen % 256
    return Spelling(row.astype(np.int32), np.concatenate([chances[0], chances[1]]).astype(np.float32))


@dataclass
class Sample:
    """State of the hierarchy in one sweep; seats of a bucket follow from it and the bucket's number."""

    seed: int
    spelling: Spelling
    discount: float
    tables: float
    customers: float
    known: float = 0.0

    def seat_words(self, bucket: int, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        pull = (STRENGTH + self.discount * self.tables) * spelled
        return seat(counts, pull, self.discount, random_draw(np.random.default_rng([self.seed, bucket])))

    def predict(self, bucket: int, counts: np.ndarray, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Predictive probability of every word; ``known`` is the share of spellings that are known words."""
        spelled = np.exp(self.spelling.log_words(data, ends))
        own = counts - self.discount * self.seat_words(bucket, counts, spelled)
        fresh = np.where(counts > 0, spelled, max(1 - self.known, 1e-9))
        return (own + (STRENGTH + self.discount * self.tables) * fresh) / (STRENGTH + self.customers)


def _slices(batches: Iterator[pa.RecordBatch], buckets: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per slice of text: its documents, their words as numbers, and the distinct words by bucket with their training counts.

    Every document is followed by the end token, which is also what stands before the first word of the next one.
    """
    for number, part in enumerate(text_slices(batches)):
        words, n_docs = split_words(part.column("text"), TABLE), part.num_rows
        data = words.data.tobytes()
        ids, ends = word_ids(data)
        hashes = np.append(word_hashes(words)[first_places(ids)], np.uint64(0))
        data = chosen_words(data, ends, first_places(ids)) + END
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        names = np.array([data[a:b] for a, b in zip(np.append(0, ends).tolist(), ends.tolist())], object)
        order = np.argsort(names, kind="stable")  # neighbours in the alphabet pack best
        order = order[np.argsort(bucket[order], kind="stable")]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        tokens, sizes = rank[np.insert(ids, words.first[1:], len(order) - 1)], np.diff(words.first) + 1
        learned = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), sizes)
        counts = np.bincount(tokens, learned, len(order))
        asked = [
            {"bucket": int(bucket[own[0]]), "words": zstandard.compress(chosen_words(data, ends, own), LEVEL), "counts": packed(counts[rank[own]], "<u4")}
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        ]
        row = {
            "slice": [(TaskContext.get().partitionId() << 32) + number],
            "doc_ids": pa.array([part.column("doc_id").to_pylist()], schema.field("doc_ids").type),
            "held_out": [part.column("held_out").to_pylist()],
            "n_tokens": [sizes.tolist()],
            "tokens": [packed(tokens, "<u4")],
            "end": [int(rank[-1])],
            "buckets": [packed(bucket[order], "<u4")],
            "asked": [asked],
        }
        yield pa.RecordBatch.from_pydict(row, schema)


def _menu(table: pa.Table) -> pa.Table:
    """All distinct words of a bucket with their training counts, and the places of each slice's words among them."""
    texts = [zstandard.decompress(x.as_py()) for x in table.column("words")]
    data = b"".join(texts)
    ids, ends = word_ids(data)
    counts = np.bincount(ids, np.concatenate([unpacked(x.as_py(), "<u4") for x in table.column("counts")])).astype(np.int64)
    places = [packed(own, "<u4") for own in np.split(ids, np.cumsum([t.count(b" ") for t in texts])[:-1])]
    row = {
        "bucket": table.column("bucket")[0].as_py(),
        "words": zstandard.compress(chosen_words(data, ends, first_places(ids)), LEVEL),
        "counts": packed(counts, "<i8"),
        "n": int(counts.sum()),
        "v": int((counts > 0).sum()),
        "slices": table.column("slice").to_pylist(),
        "places": places,
        "customers": [],
        "tables": [],
        "chances": [],
    }
    return pa.Table.from_pylist([row], MENU)


def word_pairs(tokens: np.ndarray, end: int, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of successive words, as their first and second words, and the pair that each token ends."""
    codes, pair = np.unique(np.append(end, tokens[:-1]).astype(np.int64) * n_words + tokens, return_inverse=True)
    return codes // n_words, codes % n_words, pair


def by_bucket(word_bucket: np.ndarray, first: np.ndarray, second: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every pair, which follows from those of its words, and the pairs in ascending order of buckets."""
    bucket = (word_bucket[first].astype(np.int64) + word_bucket[second]) % buckets
    return bucket, np.argsort(bucket, kind="stable")


def _asked_pairs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each slice and bucket, the keys of its distinct word pairs and their training counts."""
    for batch in batches:
        for row in batch.to_pylist():
            word_bucket = unpacked(row["buckets"], "<u4")
            first, second, pair = word_pairs(unpacked(row["tokens"], "<u4"), row["end"], len(word_bucket))
            counts = np.bincount(pair, np.repeat(~np.array(row["held_out"]), row["n_tokens"]))
            data = np.frombuffer(b"".join(zstandard.decompress(x["words"]) for x in row["asked"]), np.uint8)
            hashes = word_hashes(Words(data, np.append(0, np.flatnonzero(data == 32) + 1), np.empty(0)))
            keys = mixed(mixed(hashes)[first] + hashes[second]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, -KEY_BYTES:]
            bucket, order = by_bucket(word_bucket, first, second, buckets)
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": [row["slice"]] * len(parts),
                    "bucket": [int(bucket[own[0]]) for own in parts],
                    "keys": [keys[own].tobytes() for own in parts],
                    "counts": [packed(counts[own], "<u4") for own in parts],
                }
            )


def _pair_totals(table: pa.Table) -> pa.Table:
    """Training count of every pair in the whole corpus, doubled; one is added for the one slice that speaks for the pair."""
    table = table.sort_by("slice")
    sizes = [len(x.as_py()) // KEY_BYTES for x in table.column("keys")]
    keys = np.zeros((sum(sizes), 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(b"".join(x.as_py() for x in table.column("keys")), np.uint8).reshape(-1, KEY_BYTES)
    _, first, pair = np.unique(keys.view("<u8").ravel(), return_index=True, return_inverse=True)
    totals = 2 * np.bincount(pair, np.concatenate([unpacked(x.as_py(), "<u4") for x in table.column("counts")])).astype(np.int64)[pair]
    totals[first] += 1
    return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"), "totals": [packed(own, "<i8") for own in np.split(totals, np.cumsum(sizes)[:-1])]})


def _seated(word_bucket: np.ndarray, first: np.ndarray, second: np.ndarray, tables: np.ndarray) -> list[dict]:
    """For each bucket of words, the tables in the restaurant of each word and the tables at which it is served."""
    cuts = np.flatnonzero(np.diff(word_bucket)) + 1
    inside, served = (np.split(np.bincount(word, tables, len(word_bucket)), cuts) for word in (first, second))
    return [{"bucket": int(b), "inside": packed(i, "<u4"), "served": packed(s, "<u4")} for b, i, s in zip(word_bucket[np.append(0, cuts)], inside, served)]


def _with_totals(own: pa.Table, totals: pa.Table, buckets: int) -> pa.Table:
    """Corpus counts of the word pairs of a slice, and the first seating: one table for every pair.

    The pairs for which the slice speaks and that have more than one customer are listed, as only they can be seated otherwise.
    """
    row, word_bucket = own.to_pylist()[0], unpacked(own.column("buckets")[0].as_py(), "<u4")
    first, second, _ = word_pairs(unpacked(row["tokens"], "<u4"), row["end"], len(word_bucket))
    found = np.empty(len(first), np.int64)
    found[by_bucket(word_bucket, first, second, buckets)[1]] = np.concatenate([unpacked(x.as_py(), "<i8") for x in totals.sort_by("bucket").column("totals")])
    speaks = np.where(found % 2 == 1, found // 2, 0)
    shared = speaks > 1
    counted = {
        "slice": row["slice"],
        "totals": packed(found // 2, "<i8"),
        "shared": [packed(first[shared], "<u4"), packed(second[shared], "<u4"), packed(speaks[shared], "<i8")],
        "seated": _seated(word_bucket, first, second, speaks > 0),
        "once": int((speaks == 1).sum()),
        "twice": int((speaks == 2).sum()),
    }
    return pa.Table.from_pylist([counted], COUNTED)


def _received(seated: pa.Table, menu: pa.Table) -> pa.Table:
    """Customers of every word in the restaurant of single words, and the tables in the restaurant of each word.

    The first seating comes whole, each later one as the tables that it has beyond the first.
    """
    row = menu.to_pylist()[0]
    places, n = dict(zip(row["slices"], row["places"])), len(unpacked(row["counts"], "<i8"))
    word = np.concatenate([unpacked(places[x.as_py()], "<u4") for x in seated.column("slice")])
    for own, sent in (("tables", "inside"), ("customers", "served")):
        received = np.bincount(word, np.concatenate([unpacked(x.as_py(), "<u4") for x in seated.column(sent)]), n).astype(np.int64)
        row[own].append(packed(received + (unpacked(row[own][0], "<i8") if row[own] else 0), "<i8"))
    return pa.Table.from_pylist([row], MENU)


def _letters(batches: Iterator[pa.RecordBatch], sample: Sample | None) -> Iterator[pa.RecordBatch]:
    """Seat the words of each bucket; returns their tables as customers of the spelling model.

    A cell is three successive bytes; cell -1 holds the number of tables, and
    cell -2 the share of spellings that are known words.
    """
    for batch in batches:
        for bucket, words, counts in zip(*(batch.column(c).to_pylist() for c in ("bucket", "words", "customers"))):
            data, counts = zstandard.decompress(words), unpacked(counts[-1], "<i8")
            ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
            spelled = np.zeros(len(counts)) if sample is None else np.exp(sample.spelling.log_words(data, ends))
            tables = np.minimum(counts, 1) if sample is None else sample.seat_words(bucket, counts, spelled)
            context, letters = contexts(data, ends)
            used = np.bincount(letters, minlength=256).nonzero()[0]
            short = np.zeros(256, np.int64)
            short[used] = np.arange(len(used))
            customers = np.bincount((short[context >> 8] * len(used) + short[context & 255]) * len(used) + short[letters], np.repeat(tables, np.diff(np.append(0, ends))))
            some = customers.nonzero()[0]
            cells = (used[some // len(used) ** 2] << 16) + (used[some // len(used) % len(used)] << 8) + used[some % len(used)]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, [-1, -2])), pa.array(np.append(customers[some], [tables.sum(), spelled[counts > 0].sum()]))], ["cell", "n"])


def _predicted(batches: Iterator[pa.RecordBatch], samples: list[Sample]) -> Iterator[pa.RecordBatch]:
    """Add the averaged probability of every single word under the present seating."""
    for batch in batches:
        for row in batch.to_pylist():
            data, customers = zstandard.decompress(row["words"]), unpacked(row["customers"][-1], "<i8")
            ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
            chance = np.mean([s.predict(row["bucket"], customers, data, ends) for s in samples], axis=0)
            chance = (chance.astype("<f4").view("<u4") & np.uint32(0xFFFFF000)).view("<f4")  # twelve bits of precision, which pack well
            yield pa.RecordBatch.from_pylist([row | {"chances": [*row["chances"], packed(chance, "<f4")]}], MENU)


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice, what is known of the words it asked about."""
    for batch in batches:
        for row in batch.to_pylist():
            counts = unpacked(row["counts"], "<i8")
            tables, chances = [unpacked(x, "<i8") for x in row["tables"]], [unpacked(x, "<f4") for x in row["chances"]]
            for number, content in zip(row["slices"], row["places"]):
                own = unpacked(content, "<u4")
                answer = {
                    "slice": number,
                    "bucket": row["bucket"],
                    "counts": packed(counts[own], "<i8"),
                    "tables": [packed(x[own], "<i8") for x in tables],
                    "chances": [packed(x[own], "<f4") for x in chances],
                }
                yield pa.RecordBatch.from_pylist([answer], ANSWER)


@dataclass
class Restaurants:
    """The word pairs of a slice, each a dish in the restaurant of its first word, with all their seatings so far."""

    first: np.ndarray
    second: np.ndarray
    pair: np.ndarray
    totals: np.ndarray
    counts: np.ndarray
    tables: list[np.ndarray]
    chances: list[np.ndarray]
    discount: float

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray, pair: np.ndarray, totals: np.ndarray, answers: pa.Table, discount: float) -> Restaurants:
        """``answers`` are in ascending order of buckets, as the words of the slice are numbered."""
        counts = np.concatenate([unpacked(x.as_py(), "<i8") for x in answers.column("counts")])
        tables, chances = ([np.concatenate([unpacked(x, kind) for x in state]) for state in zip(*answers.column(c).to_pylist())] for c, kind in (("tables", "<i8"), ("chances", "<f4")))
        return cls(first, second, pair, totals, counts, tables, chances, discount)

    def fresh(self, state: int) -> np.ndarray:
        """Pull of a new table for each pair: the share of its restaurant for new tables times the chance of the single word."""
        return (STRENGTH + self.discount * self.tables[state][self.first]) * self.chances[state][self.second].astype(np.float64)

    def seating(self, state: int) -> np.ndarray:
        """Tables of every pair in one of the seatings."""
        if not state:
            return np.minimum(self.totals, 1)
        weight = self.fresh(state - 1)
        return seat(self.totals, weight, self.discount, repeatable_draw(weight, state))

    def predict(self) -> np.ndarray:
        """Probability of the second word of every pair after the first, averaged over the seatings."""
        each = [self.totals - self.discount * self.seating(k) + self.fresh(k) for k in range(len(self.chances))]
        return np.mean(each, axis=0) / (STRENGTH + self.counts[self.first])


def _reseated(own: pa.Table, answers: pa.Table, discount: float) -> pa.Table:
    """Seat the word pairs for which a slice speaks anew; returns the tables beyond the first of each."""
    answers = answers.sort_by("bucket")
    first, second, totals = (unpacked(x, kind) for x, kind in zip(own.column("shared")[0].as_py(), ("<u4", "<u4", "<i8")))
    pairs = Restaurants.of(first, second, np.arange(len(first)), totals, answers, discount)
    word_bucket = np.repeat(answers.column("bucket").to_numpy(), [len(unpacked(x.as_py(), "<i8")) for x in answers.column("counts")])
    rows = _seated(word_bucket, first, second, pairs.seating(len(pairs.chances)) - 1)
    return pa.Table.from_pylist([{"slice": own.column("slice")[0].as_py()} | x for x in rows])


def _scores(own: pa.Table, known: pa.Table, discount: float, vocabulary: float) -> pa.Table:
    """Sum the log-probabilities of the words of every document of a slice; ``known`` has the counts of its pairs in bucket -1."""
    known = known.sort_by("bucket")
    totals, answers = unpacked(known.column("counts")[0].as_py(), "<i8"), known.slice(1)
    n_words = sum(len(unpacked(x.as_py(), "<i8")) for x in answers.column("counts"))
    pairs = Restaurants.of(*word_pairs(unpacked(own.column("tokens")[0].as_py(), "<u4"), own.column("end")[0].as_py(), n_words), totals, answers, discount)
    tokens = np.array(own.column("n_tokens")[0].as_py())
    doc, counts = np.repeat(np.arange(len(tokens)), tokens), pairs.counts[pairs.second]
    total = lambda values: np.bincount(doc, values[pairs.pair], len(tokens))
    return pa.table(
        {
            "doc_id": own.column("doc_ids")[0].values,
            "held_out": own.column("held_out")[0].values,
            "n_tokens": tokens,
            "n_known": total(counts > 0).astype(np.int64),
            "base_score": total(np.log10(counts + 1.0)) - tokens * np.log10(vocabulary),
            "score": total(np.log10(pairs.predict())),
        }
    )


def count_words(slices: DataFrame) -> DataFrame:
    """All distinct words of the corpus in buckets."""
    asked = slices.select("slice", F.explode("asked").alias("a")).select("slice", "a.*")
    return checkpointed(asked.groupBy("bucket").applyInArrow(_menu, MENU_DDL))


def count_pairs(slices: DataFrame, buckets: int) -> DataFrame:
    """Corpus counts of the word pairs of every slice."""
    totals = slices.mapInArrow(lambda b: _asked_pairs(b, buckets), "slice long, bucket long, keys binary, counts binary").groupBy("bucket").applyInArrow(_pair_totals, "slice long, bucket long, totals binary")
    own = slices.select("slice", "tokens", "end", "buckets").groupBy("slice")
    return checkpointed(own.cogroup(totals.groupBy("slice")).applyInArrow(lambda s, t: _with_totals(s, t, buckets), COUNTED_DDL))


def learn_words(menus: DataFrame, start: Sample | None) -> list[Sample]:
    """Gibbs sweeps over the restaurant of single words and the spelling model below it, from the state ``start``."""
    spark, sample, samples = menus.sparkSession, start, []
    sizes = menus.mapInArrow(_sizes, "customers long, once long, twice long").groupBy().sum().first()
    customers, once, twice = (x or 0 for x in sizes)
    for sweep in range(SWEEPS + 1):
        if sample is not None:
            sample = replace(sample, discount=fitted_discount(once, twice), customers=float(customers))
        shared = spark.sparkContext.broadcast(sample)
        seated = menus.select("bucket", "words", "customers").mapInArrow(lambda b, shared=shared: _letters(b, shared.value), "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
        cells, letters = (c.to_numpy() for c in seated.orderBy("cell").toArrow().columns)  # a row for each three bytes that occur
        tables = float(letters[cells == -1].sum())
        if sample is not None:
            sample.known = float(letters[cells == -2].sum())
            samples.append(sample)
        cells, letters = cells[cells >= 0], letters[cells >= 0].astype(np.int64)
        spelling = learn_spelling(cells // 256, cells % 256, letters, np.random.default_rng(sweep))
        sample = Sample(sweep, spelling, fitted_discount(once, twice), tables, float(customers))
    return samples[-AVERAGED:]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Customers of each bucket, and its words with one and with two of them."""
    for batch in batches:
        for content in batch.column("customers").to_pylist():
            own = unpacked(content[-1], "<i8")
            yield pa.RecordBatch.from_pydict({"customers": [int(own.sum())], "once": [int((own == 1).sum())], "twice": [int((own == 2).sum())]})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows that are not ``held_out``.

    Letters A-Z count as lower case; every text ends with an end token, so a
    null or empty one has just that. Columns: doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one word
    frequencies) and score. The perplexity of a text is
    10 ** (-score / n_tokens). One row per input row.
    """
    spark = docs.sparkSession
    named = identified(docs.withColumn("__held_out", F.coalesce(held_out, F.lit(False))), id_col, text_col, "__held_out").withColumnRenamed("__held_out", "held_out")
    id_type = named.schema["doc_id"].dataType.simpleString()
    buckets = 1 + (named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    ddl = f"slice long, doc_ids array<{id_type}>, held_out array<boolean>, n_tokens array<long>, tokens binary, end long, buckets binary, asked array<struct<bucket:bigint,words:binary,counts:binary>>"
    schema = to_arrow_schema(spark.createDataFrame([], ddl).schema)
    slices = checkpointed(named.mapInArrow(lambda b: _slices(b, buckets, schema), ddl))
    menus = count_words(slices)
    n, v = (x or 0 for x in menus.agg(F.sum("n"), F.sum("v")).first())
    release_shuffles(spark)
    counted = count_pairs(slices, buckets)
    release_shuffles(spark)
    discount = fitted_discount(*(x or 0 for x in counted.agg(F.sum("once"), F.sum("twice")).first()))

    seated, state = counted.select("slice", F.explode("seated").alias("a")).select("slice", "a.*"), None
    for seating in range(PAIR_SEATINGS):
        menus = checkpointed(seated.groupBy("bucket").cogroup(menus.groupBy("bucket")).applyInArrow(_received, MENU_DDL))
        samples = learn_words(menus, state)
        state, shared = samples[-1], spark.sparkContext.broadcast(samples)
        menus = menus.mapInArrow(lambda b, shared=shared: _predicted(b, shared.value), MENU_DDL)
        answers = menus.mapInArrow(_answers, "slice long, bucket long, counts binary, tables array<binary>, chances array<binary>")
        if seating < PAIR_SEATINGS - 1:
            seated = counted.select("slice", "shared").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(lambda s, a: _reseated(s, a, discount), "slice long, bucket long, inside binary, served binary")
    del seated
    release_shuffles(spark)
    known = answers.unionByName(counted.select("slice", F.lit(-1).cast("long").alias("bucket"), F.col("totals").alias("counts")), allowMissingColumns=True)
    out = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = slices.drop("asked", "buckets").groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(lambda s, k: _scores(s, k, discount, float(n + v + 1)), out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(n)).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of all documents; one in seven is held out of training."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
