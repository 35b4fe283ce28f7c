"""Packed sequences hold every id once, in order; cuts are the cheapest there are."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlake.llm.common import tokenizer_file
from ledgerlake.llm.packing import Costs, best_cuts, pack_documents, stops, word_ids

ODD = [
    None, "", " \n\t", "Hello, WORLD. It's 1999!", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "Ünï İstanbul ΣΑΣ é   x y\x1cz \x85", "日本語の文。次の文！",
    "spam " * 9000, "x" * 5000, "One. Two? \"Three!\" " * 900,
]


def expected_ids(text):
    return Tokenizer.from_str(tokenizer_file(None, "word_bpe_49k.json")).encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_the_tokenizer():
    encoder = word_ids(tokenizer_file(None, "word_bpe_49k.json"))
    for _ in range(2):  # the second time from memory
        ids, edges = encoder.encode(pa.array(ODD, pa.string()))
        assert [ids[a:b].tolist() for a, b in pairwise(edges)] == [expected_ids(t) for t in ODD]


def test_sequences_hold_every_id_once(spark):
    rows = [(k, t, "o", "i") for k, t in enumerate(ODD)] + [(None, "no id", "o", "i"), (3, ODD[3], "o", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string, ids string").repartition(2)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, length=1000).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for doc_id, text in [*enumerate(ODD), (None, "no id")]:
        whole = [*expected_ids(text), 2]
        copies = 2 if doc_id == 3 else 1
        assert sorted(x for s, ids, _ in pieces[doc_id] for x in range(s, s + len(ids))) == sorted([*range(len(whole))] * copies)
        assert all(ids == whole[s : s + len(ids)] and n == len(whole) for s, ids, n in pieces[doc_id])
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(parts))
        assert sum(n for _, n in parts) <= 1000
    sizes = [sum(n for _, n in parts) for parts in sequences.values()]
    padding = sum(1000 - n for n in sizes if n & (n - 1))
    assert padding < 0.03 * sum(sizes)


def test_cuts_are_the_cheapest():
    pick = random.Random(8)
    for length in (7, 16, 30):
        edges = np.cumsum([0] + [pick.randrange(1, 40) for _ in range(12)])
        ends = np.array([pick.random() < 0.2 for _ in range(edges[-1])])
        at, cost = stops(edges, ends, length, Costs(sequence=3, sentence_end=2, inside_sentence=5, step=4))
        place = {p: k for k, p in enumerate(at.tolist())}

        def price(cuts):
            return sum((0 if (b - a) & (b - a - 1) == 0 else length - (b - a)) + cost[place[b]] for a, b in pairwise(cuts))

        least = [0] + [None] * (len(at) - 1)
        for j in range(1, len(at)):
            least[j] = min(least[i] + price([at[i], at[j]]) for i in range(j) if at[j] - at[i] <= length)
        cuts = best_cuts(at, cost, length).tolist()
        assert cuts[0] == 0 and cuts[-1] == edges[-1] and max(b - a for a, b in pairwise(cuts)) <= length
        assert price(cuts) == least[-1]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
