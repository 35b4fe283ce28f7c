"""Text operators against brute-force versions, on small tables with odd rows.

All texts, keys and addresses here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, decontamination, exact_dedup, language_model, personal_data, quality, secret_scan, simhash, substring_dedup, token_files
from ledgerlake.llm.common import tokenizer_file

WORDS = ["stone", "river", "a", "the", "Lamp", "over", "green", "été", "walks", "by", "x1", "=="]
SCHEMA = "doc_id long, text string, source string, digest string, row long, spans string, held_out string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    shared = prose(1, 60)
    rows = [(k, prose(k + 10, 5 + 7 * k)) for k in range(20)]
    rows += [(20, shared + " " + prose(3, 30)), (21, prose(4, 30) + "\n\t" + shared), (22, shared), (23, shared.replace(" ", "  "))]
    rows += [(24, None), (25, ""), (26, " \n "), (27, "one"), (28, "spam " * 90), (None, prose(5, 50)), (None, None)]
    rows += [(30, "mail bo.b@ex-ample.org or +49 (30) 1234567, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"), (31, prose(6, 20000))]
    return rows + [rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", "d", 1, "s", "h") for i, t in texts], SCHEMA)


def by_id(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs, texts):
    found = exact_dedup.exact_duplicates(docs, fan_in=2).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in texts]
    first = {p: min((i for (i, _), q in zip(texts, plain) if q == p and i is not None), default=None) for p in plain}
    expected = [(i, first[p], plain.count(p), hashlib.sha256(p.encode()).hexdigest()) for (i, _), p in zip(texts, plain)]
    assert by_id((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == by_id(expected)
    assert sum(r.kept for r in found) == len(set(plain))
    assert exact_dedup.without_duplicates(docs).count() == len(set(plain))


def test_repeated_passages(docs, texts):
    size, every = 35, [words(t) for _, t in texts]
    seen = Counter(tuple(w[k : k + size]) for w in every for k in range(len(w) - size + 1))
    expected = []
    for (i, _), w in zip(texts, every):
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)}
        expected.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert by_id(substring_dedup.remove_repeated_passages(docs).collect()) == by_id(expected)


def test_window_hash_collisions_are_settled_by_words(monkeypatch):
    monkeypatch.setattr(substring_dedup, "window_hashes", lambda values, size: np.zeros(len(values) - size + 1, np.uint64))
    ids = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3])
    assert substring_dedup.repeated_windows(ids, np.arange(7), 3).tolist() == [True, False, False, False, False, False, True]


def test_simhash_groups(docs, texts):
    import xxhash

    prints = []
    for _, t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        n = min(3, len(w))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + n]).encode(), 42) for k in range(len(w) - n + 1)] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    values = np.array(prints, np.uint64)
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    root = simhash.groups(left, right, len(values))
    first = {r: min((i for (i, _), s in zip(texts, root) if s == r and i is not None), default=None) for r in root}
    assert by_id(simhash.simhash_components(docs).collect()) == by_id((i, f"{p:016x}", first[r]) for (i, _), p, r in zip(texts, prints, root))


def test_chains_connect(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, simhash.connected(links).collect()))
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_encoding_round_trip(docs, texts):
    library = Tokenizer.from_str(tokenizer_file(None))
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts]
    assert by_id(bpe.encode_texts(docs).collect()) == by_id(expected)


def test_encoder_on_mixed_text():
    pick, parts = random.Random(2), ["a", " ", "  ", "\n", "\x1c", "\x85", "é", "<|endoftext|>", "'ll", "12", "--", "　", "日本", "😀", " the", "eeee"]
    cases = ["".join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(2000)]
    content = tokenizer_file(None)
    expected = [x.ids for x in Tokenizer.from_str(content).encode_batch(cases, add_special_tokens=False)]
    import pyarrow as pa

    for encoder in (bpe.BytePairCodec(content), token_files.WordEncoder(content)):
        ids, edges = encoder.encode(pa.array(cases))
        assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == expected


def test_token_files_open_single_documents(spark, docs, texts, tmp_path):
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, folder, file_bytes=2000)
    read = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in read] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in read] == [sum(x.n_tokens for x in read[:k]) for k in range(len(read))]
    names = sorted(tmp_path.glob("ids/*.tok"))
    assert len(names) > 1
    file = token_files.TokenFile(names[-1].read_bytes(), (tmp_path / "ids/dictionary.zdict").read_bytes())
    library = Tokenizer.from_str(tokenizer_file(None))
    assert file.document(len(file) - 1)[:-1].tolist() == library.encode(dict(texts)[int(file.ids[-1])], add_special_tokens=False).ids
    with pytest.raises(ValueError):
        token_files.TokenFile(names[-1].read_bytes(), b"other")


def test_personal_data(docs):
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [personal_data.KINDS[s.kind] for s in found[30].spans] == ["email", "ip", "card", "phone", "term", "term", "term"]
    assert found[30].masked_text == "[TERM] [EMAIL] or [PHONE], [TERM] [CARD], [TERM] [IP] not 10.0.0.256"
    assert found[24].spans == [] and found[24].masked_text == ""


def test_terms_that_disclose(spark):
    rows = [(k, f"ask wexford about {k} via boss@firm.test now") for k in range(6)] + [(k, f"plain about text {k} via road") for k in range(10, 40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    masked = {r.doc_id: r.masked_text for r in found}
    assert masked[0] == "ask [TERM] about 0 via [EMAIL] now" and masked[10] == rows[6][1]


def masked_texts(spark, texts: list[str]) -> list[str]:
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [r.masked_text for r in found.orderBy("doc_id").collect()]


def test_a_value_in_a_single_text_is_disclosed_by_its_rare_words(spark):
    plain = [f"plain words about road {k}" for k in range(40)]
    assert masked_texts(spark, ["words about Wexford: boss@firm.test", *plain]) == ["words about [TERM]: [EMAIL]", *plain]


def test_copies_of_a_text_do_not_hide_its_disclosing_words(spark):
    letters = [f"Wexford about {k} via boss@firm.test" for k in range(3)]
    found = masked_texts(spark, letters + letters[:1] * 60 + [f"plain about via {k}" for k in range(60)])
    assert found[:4] == [f"[TERM] about {k} via [EMAIL]" for k in (0, 1, 2, 0)]


def test_disclosing_words_are_masked_in_the_whole_text(spark):
    filler = "plain words about road " * 200
    found = masked_texts(spark, [f"Wexford {filler}boss@firm.test {filler}WEXFORD", *[f"{filler}{k}" for k in range(40)]])
    assert found[0] == f"[TERM] {filler}[EMAIL] {filler}[TERM]"


def test_secret_ownership(spark):
    copied, own = "Zx9Kq2Lm7Pw4Rt6Y", "Qa8Ws3Ed5Rf7Tg1H"
    rows = [(k, f"é password = '{copied}'", f"o{k}") for k in range(4)] + [(9, f"API_KEY: {own} token: short", "o9"), (10, None, None)]
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s.start, s.end, s.copied) for s in found[0]] == [(2, 30, True)]
    assert [(s.start, s.end, s.copied) for s in found[9]] == [(0, 25, False)] and found[10] == []


def test_secret_spans_in_odd_texts(spark):
    """Base spans against one plain search for each kind; all credentials are made up."""
    code = "Zx9Kq2Lm7Pw4Rt6YbN3vC5"
    rows = [
        "日本語" * 300_000, f"日本語{code}xy語", "a" * 500_000, f"{code} {code}aZ9-{code}", "secret = abcdefgh token:short API-key=12345678 api_key = '12345678'",
        "AKIA" + "Q7" * 8 + " AKIAQ AKIA" + "AKIA" * 4, "0" * 31 + " " + "0a" * 16 + "G" + "f" * 40, "", None, f"password: {code}" * 3000,
    ]
    table = spark.createDataFrame([(k, t, "s") for k, t in enumerate(rows)], "doc_id long, text string, source string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in secret_scan.scan_secrets(table).collect()}
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for k, text in enumerate(rows):
        plain = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 8]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        assert [s for s in found[k] if s[1] < 3] == sorted(plain)
    assert [s for s in found[3] if s[1] == 3] == [(23, 3, 71)] and found[0] == [] and [s[1] for s in found[1]] == [3]


def test_benchmark_copies(spark, docs, texts):
    item = dict(texts)[9]
    changed = item.split()
    changed[10], changed[30] = "other", "words"
    rows = [(1, prose(70, 50) + " " + item.upper() + "!"), (2, " ".join(changed)), (3, " ".join(item.split()[:20])), (4, None), (5, prose(71, 300))]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1)}


def test_edited_copies_of_a_widely_copied_item(spark):
    item = [f"word{k}" for k in range(15)]
    edited = [f"other{k}" if k in (8, 11, 14) else w for k, w in enumerate(item)]
    rows = [(k, f"{prose(k, 20)} {' '.join(item if k < 12 else edited)}") for k in range(15)] + [(20, prose(20, 40))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: r.similarity for r in found} == {k: 1.0 if k < 12 else 0.8 for k in range(15)}


def test_copies_with_evenly_spread_changes_and_short_items(spark):
    item = [f"word{k}" for k in range(40)]
    fifth = [f"other{k}" if k % 5 == 4 else w for k, w in enumerate(item)]
    fourth = [f"other{k}" if k % 4 == 3 else w for k, w in enumerate(item)]
    rows = [(1, f"{prose(1, 30)} {' '.join(fifth)} {prose(2, 30)}"), (2, " ".join(fourth)), (3, f"{prose(3, 9)} Alpha, beta gamma delta. {prose(4, 9)}"), (4, "alpha beta and gamma delta")]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "alpha beta gamma delta")], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == {(1, 1): 0.8, (3, 2): 1.0}


def test_leaks_equal_those_of_aligning_every_pair(spark):
    """Items share a question template, and documents hold edited copies of them, the template or neither."""
    pick = random.Random(12)
    items = ["which of these is the right answer to".split() + [pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(pick.randrange(4, 40))] for _ in range(30)]
    rows = []
    for k in range(90):
        copy = [w if pick.random() > k % 3 * 0.12 else f"new{pick.randrange(99)}" for w in pick.choice(items)]
        rows.append((k, " ".join([prose(k, pick.randrange(60)), *copy, prose(k + 500, pick.randrange(60))])))
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), benchmark).collect()
    number = {}
    coded = lambda text: np.array([number.setdefault(w, len(number)) for w in re.findall("[^\\x00-\\x2f\\x3a-\\x40\\x5b-\\x60\\x7b-\\x7f]+", text.lower())])
    shares = {(d, k): decontamination.matched_words(coded(t), coded(" ".join(i))) / len(i) for d, t in rows for k, i in enumerate(items)}
    assert len(found) > 40 and {(r.doc_id, r.item_id) for r in found} == {pair for pair, share in shares.items() if share >= 0.8}


def test_quality_on_held_out_texts(spark):
    rows = [(k, prose(k, 60) if k % 2 else " ".join(w + "$$$" for w in prose(k, 60).split())) for k in range(240)] + [(999, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    found = table.withColumn("score", quality.learned_scorer(table, labels)("text")).filter(quality.held_out()).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in found if r.text]) > 0.95


def test_likelihood(docs, texts):
    found = language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()
    every = [(i, [w.lower() for w in words(t)] + ["\n"]) for i, t in texts]
    counts = Counter(w for i, x in every if i is None or i % 4 != 1 for w in x)
    total, kinds = sum(counts.values()), len(counts)
    expected = [(i, len(x), sum(w in counts for w in x), total, round(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in x), 4)) for i, x in every]
    assert by_id((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == by_id((*e[:4], float(e[4])) for e in expected)
    assert all(r.score < 0 for r in found)


def test_likelihood_depends_on_the_order_of_words(spark):
    pick = random.Random(5)
    chain = {w: pick.sample(WORDS, 2) for w in WORDS}

    def told(n: int) -> list[str]:
        out = [pick.choice(WORDS)]
        while len(out) < n:
            out.append(pick.choice(chain[out[-1]]))
        return out

    held = [told(40) for _ in range(20)]
    rows = [(k, " ".join(told(60))) for k in range(100, 400)] + [(k, " ".join(t)) for k, t in enumerate(held)]
    rows += [(k + 50, " ".join(pick.sample(t, len(t)))) for k, t in enumerate(held)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    score = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") < 100).collect()}
    assert all(score[k] > score[k + 50] for k in range(20))
    # Two words can follow each word, so a good model needs little more than one bit a word.
    assert np.mean([-score[k] for k in range(20)]) / 41 < 1.5 * np.log10(2)


def test_pair_chances_sum_to_one():
    pick = np.random.default_rng(3)
    n = 12
    counts = pick.integers(0, 9, (n, n))
    first, second = (x.ravel() for x in np.indices((n, n)))
    single = pick.dirichlet(np.ones(n))
    one = np.minimum(counts, 1).sum(1)
    pairs = language_model.Restaurants(first, second, np.arange(n * n), counts.ravel(), counts.sum(1), [one], [single], 0.7)
    again = pairs.seating(1).reshape(n, n)
    assert ((again >= np.minimum(counts, 1)) & (again <= counts)).all()
    pairs.tables.append(again.sum(1))
    pairs.chances.append(single)
    assert np.allclose(pairs.predict().reshape(n, n).sum(1), 1)


def test_repetition_is_junk_whatever_the_word(spark):
    again = lambda k: " ".join(f"{w} {w} {w} {w} {w} {w}" for w in prose(k, 12).split())
    table = spark.createDataFrame([(k, prose(k, 70) if k % 2 else again(k)) for k in range(400)], "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    found = table.withColumn("score", quality.learned_scorer(table, labels)("text")).filter(quality.held_out()).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in found]) > 0.97


def test_training_recovers_from_too_long_steps():
    documents = [(np.array([k % 2], np.uint16), np.ones(1, np.float32)) for k in range(200)]
    model = quality.train(documents, [k % 2 for k in range(200)], rate=1e6)
    assert np.isfinite(model.margins).all() and model.margins[1] + model.bias > 0 > model.margins[0] + model.bias


def test_filters_judge_rows_with_shared_or_missing_ids_by_their_text(spark):
    copy, item = prose(80, 60), prose(81, 40)
    rows = [(1, copy), (1, copy), (1, prose(82, 60)), (None, prose(83, 60)), (None, item), (None, copy), (2, copy), (3, None), (4, "")]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, one int")
    near = simhash.without_near_duplicates(table)
    assert near.columns == table.columns
    assert by_id((r.doc_id, r.text) for r in near.collect()) == by_id([rows[0], rows[2], rows[3], rows[4], rows[7]])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = decontamination.without_leaks(table, benchmark).collect()
    assert by_id((r.doc_id, r.text) for r in clean) == by_id(rows[:4] + rows[5:])


def test_empty_tables(docs):
    none = docs.limit(0)
    jobs = [exact_dedup.exact_duplicates, simhash.simhash_components, substring_dedup.remove_repeated_passages, bpe.encode_texts, personal_data.find_personal_data, secret_scan.scan_secrets]
    assert [job(none).count() for job in jobs] == [0] * len(jobs)
    assert language_model.score_texts(none, F.lit(False)).count() == 0
    assert decontamination.leaked_items(none, none, item_col="row").count() == 0
