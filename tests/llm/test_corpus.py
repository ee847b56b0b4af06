"""Corpus operators against brute force, round trips and the public tokenizer libraries, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from balanza.llm import bpe, fingerprints, mixing, near_duplicates, passages, quality, search, substrings, suffix_tree, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, key string, document string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: repeated rows, shared passages, near copies, periodic and very long texts, NULLs and odd spaces."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ta", "lo", "ri", "én", "ß", "ku"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(90))
    texts = [" ".join(word() for _ in range(rng.choice([3, 40, 200]))) for _ in range(25)]
    texts += [f"{texts[i]}\n{passage} {texts[i + 1]}" for i in range(6)]
    texts += [texts[2], texts[2], passage, passage + " end", None, "", " \t\n ", "ab " * 400, "x" * 1500, "a  b   c\u001cd", " ".join(word() for _ in range(9000))]
    rows = [(i, x, [None, "b", "a", "c"][i % 4], "es", "clash", None) for i, x in enumerate(texts)]
    rows += [rows[2], (None, passage, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows(corpus):
    return [(r["doc_id"], r["text"] or "") for r in corpus.select("doc_id", "text").collect()]


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def results(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_repeated_strings(corpus, rows):
    seen = Counter(body[i : i + 400] for _, x in rows for body in [x.encode()] for i in range(len(body) - 399))
    want = []
    for doc, text in rows:
        body, gone = text.encode(), bytearray(len(text.encode()))
        for i in range(len(body) - 399):
            if seen[body[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        want.append((doc, len(body), sum(gone), len(re.findall(b"\1+", bytes(gone))), digest(bytes(a for a, b in zip(body, gone, strict=True) if not b))))
    got = substrings.remove_repeated_strings(corpus).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert results(got) == sorted(want, key=str)


def test_strings_that_start_and_end_anywhere_are_found(spark):
    rng = random.Random(3)
    source = "".join(rng.choice("abcd") for _ in range(900))
    texts = ["ab" * 90, "", "a" * 130, source, source]
    for _ in range(60):  # pieces of one source, so that repeats begin and end at every distance from each other
        cuts = [rng.randrange(820) for _ in range(4)]
        texts.append("".join(source[a : a + rng.randrange(20, 80)] + rng.choice("wxyz") for a in cuts))
    size, seen = 40, Counter(x[i : i + 40] for x in texts for i in range(len(x) - 39))
    want = []
    for doc, text in enumerate(texts):
        gone = [any(seen[text[j : j + size]] > 1 for j in range(max(i - size + 1, 0), min(i, len(text) - size) + 1)) for i in range(len(text))]
        want.append((doc, "".join(a for a, b in zip(text, gone, strict=True) if not b)))
    got = substrings.remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size)
    assert sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in got.collect()) == want


def test_repeated_passages(corpus, rows):
    last, first = 1 << 62, {}
    for doc, text in rows:
        words = WORD.findall(text)
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, last), last if doc is None else doc)
    want = []
    for doc, text in rows:
        words = WORD.findall(text)
        gone = [0] * len(words)
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < (last if doc is None else doc):
                gone[i : i + 50] = [1] * 50
        want.append((doc, len(words), sum(gone), digest(" ".join(a for a, b in zip(words, gone, strict=True) if not b).encode())))
    got = passages.remove_repeated_passages(corpus).select("document.doc_id", "n_words", "n_removed", "kept_sha256")
    assert results(got) == sorted(want, key=str)


def test_bpe_round_trip_and_edits(corpus, rows):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode_documents(bpe.encode_documents(corpus, path), path).collect()
    assert sorted((r["doc_id"] or -1, list(r["ids"]), bytes(r["decoded"])) for r in got) == sorted((d or -1, public.encode_ordinary(x), x.encode()) for d, x in rows)
    rng, text = random.Random(1), bpe.EncodedText(bpe.PrefixEncoder(bpe.merge_tables(ranks)), "It's  the start")
    for _ in range(200):
        start = rng.randint(0, len(text.text))
        text.replace(start, min(len(text.text), start + rng.randint(0, 4)), "".join(rng.choice(" 'sthe\nñ1.") for _ in range(rng.randint(0, 6))))
        assert text.ids() == public.encode_ordinary(text.text)


def test_token_files(spark, corpus, rows, workdir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    token_files.write_token_files(corpus, path, f"{workdir}/tokens")
    start = 0
    got = token_files.read_token_files(spark, f"{workdir}/tokens").orderBy("start").collect()
    for row, (doc, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])), strict=True):
        ids = [*public.encode(text, add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc, start, ids)
        start += len(ids)


def test_boundaries_select():
    values = np.cumsum(np.random.default_rng(2).integers(0, 3000, 5000))
    code = token_files.EliasFano(*token_files.EliasFano.encode(values), len(values))
    assert code.values().tolist() == values.tolist()
    assert [code.select(i) for i in range(0, 5000, 37)] == values[::37].tolist()


def test_fingerprints(corpus):
    import pyarrow as pa

    got = fingerprints.compare_fingerprints(corpus).collect()
    assert len(got) == corpus.count() and all(0 <= r[x] <= 1 for r in got for x in ("near_edited", "near_next"))
    words = [f"w{i}" for i in range(3000)]
    a, b = (fingerprints.fingerprints(pa.array([" ".join(x)])) for x in (words[:2000], words[500:2500]))
    assert abs(fingerprints.likeness(a, b)[0] - 0.6) < 0.12 and fingerprints.likeness(a, a)[0] == 1


def test_top_products(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 24)) * rng.exponential(300, (400, 1))).astype(int)
    vectors[10:60] = vectors[10]  # ties
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [5] * 24), (902, [7])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in search.top_products(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    ids, whole = np.array([*range(400), 902]), np.vstack([vectors, [7] + [0] * 23])
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        want += [(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want


def test_searches_return_exact_products_that_reach_the_least():
    small = np.random.default_rng(5).integers(-100, 100, (2_500, 24))
    ids = np.arange(len(small)) // 2  # each id twice
    for vectors in (small, small * 1_000_001):  # floats would round products of the larger ones
        products = vectors[:40] @ vectors.T
        least = np.sort(products, axis=1)[:, -4].astype(float)
        owner, found, scores = search.Longest(ids, vectors, np.eye(24)).search(ids[:40], vectors[:40], np.eye(24), least, 5)
        want = [(q, -products[q, i], ids[i]) for q in range(40) for i in np.flatnonzero(products[q] >= least[q]) if ids[i] != ids[q]]
        assert [*zip(owner, -scores, found, strict=True)] == sorted(want)


def test_near_duplicates_match_all_pairs(corpus, rows):
    def shingles(text):
        words = WORD.findall(text)
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else text

    sets = {text: shingles(text) for _, text in rows}
    root = {text: text for text in sets}
    for a in sets:
        for b in sets:
            if isinstance(sets[a], frozenset) and isinstance(sets[b], frozenset) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = {x: new if y == old else y for x, y in root.items()}
    least = {}
    for doc, text in rows:
        if doc is not None:
            least[root[text]] = min(least.get(root[text], doc), doc)
    got = near_duplicates.duplicate_classes(corpus).select("doc_id", "class_id")
    assert results(got) == sorted(((doc, least[root[text]]) for doc, text in rows), key=str)


def test_no_link_of_a_crowded_bucket_is_missed(spark, monkeypatch):
    def one_band(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([1] * len(batch), pa.int64()), batch.column("key")], ["band", "key"])

    monkeypatch.setattr(near_duplicates, "_band_rows", one_band)
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(30)]
    rows = [(i, x) for i, x in enumerate(texts)] + [(i + 30, x + " end") for i, x in enumerate(texts)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "class_id")
    assert results(got) == sorted(((i, i % 30) for i in range(60)), key=str)


def test_texts_around_a_common_passage_meet_their_copies_only(spark, monkeypatch):
    counted = []
    similar = near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *rest: counted.append(pairs.count()) or similar(pairs, *rest))
    passage = " ".join(f"common{i}" for i in range(100))
    texts = [f"{passage} " + " ".join(f"w{i}x{j}" for j in range(40)) for i in range(150)]
    rows = [(i, x) for i, x in enumerate(texts)] + [(i + 150, x + " new end") for i, x in enumerate(texts)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "class_id")
    assert results(got) == sorted(((i, i % 150) for i in range(300)), key=str)
    assert sum(counted) < 3000  # of 44,850 pairs


def test_shortened_copies_of_one_text_do_not_all_meet(spark, monkeypatch):
    counted = []
    similar = near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *rest: counted.append(pairs.count()) or similar(pairs, *rest))
    monkeypatch.setattr(near_duplicates, "_may_be_similar", lambda similarity: F.lit(True))
    rng, texts = random.Random(3), [[f"w{i}" for i in range(300)]]
    for i in range(150):
        gone = {x for start in rng.sample(range(0, 270, 5), 2) for x in range(start, start + 30)}
        texts.append([x for place, x in enumerate(texts[0]) if place not in gone] + [f"end{i}"])
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "copy long, text string")
    near_duplicates._links(rows.select(F.xxhash64("text").alias("key"), "copy", "text"), 0.8)
    assert sum(counted) < 8000  # all pairs are 11,325, and may meet in several rounds


def test_texts_that_repeat_a_line_more_often_are_still_found(spark):
    rows = [(i + 10 * (n > 2), " ".join(f"w{i}x{j}" for j in range(100)) + f" r{i}a r{i}b r{i}c r{i}d r{i}e r{i}f" * n) for i in range(10) for n in (2, 500)]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "class_id")
    assert results(got) == sorted(((i, i % 10) for i in range(20)), key=str)


def test_mix_reaches_its_targets(spark):
    documents = spark.createDataFrame([(i, "w " * (i % 37 + 1), "abcd"[min(3, i % 9)]) for i in range(2000)] + [(5000, None, None)], "doc_id long, text string, source string")
    plan = mixing.plan_mix(documents, shards=4).selectExpr("doc_id", "size", "target", "source_size", "size(copies) AS n", "copies.shard AS shards").collect()
    taken = Counter()
    for row in plan:
        taken["null" if row["size"] == 0 else min(3, row["doc_id"] % 9), row["target"]] += row["n"] * row["size"]
        assert row["n"] <= 3 and set(row["shards"]) <= {0, 1, 2, 3}
    assert len(plan) == 2001
    assert [(source, target, words) for (source, target), words in taken.items() if abs(words - target) > 2] == []
    assert mixing.mix_documents(documents, shards=4).count() == sum(row["n"] for row in plan)


def test_mix_fills_the_gap_before_a_long_document(spark):
    rows = [(i, "w " * 100, "a" if i < 1000 else "bc"[i % 2]) for i in range(3500)] + [(5000, "w " * 250_000, "a")]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=4)
    taken = plan.groupBy("target").agg(F.sum(F.col("size") * F.size("copies")).alias("words"))
    assert results(taken) == [(100_000.0, 100_000), (200_000.0, 200_000), (300_000.0, 300_000)]


def test_suffix_tree_beats_single_words_on_held_out_texts(spark, corpus):
    line = "once the quick fox jumps over a lazy dog near the old mill"
    documents = corpus.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + i, line) for i in range(40)], "doc_id long, text string"))
    got = suffix_tree.score_texts(documents, F.col("doc_id") % 5 == 0).where("doc_id >= 1000 AND held_out").collect()
    assert len(got) == 8 and all(r["score"] > r["base_score"] / 2 and r["n_known"] == r["n_tokens"] == 14 for r in got)


def test_suffix_tree_falls_back_to_shorter_contexts(spark):
    # The word before tells the next one; the words before that are always new.
    rows = [(i, f"a{i} b{i} key{i % 20} door{i % 20}") for i in range(400)]
    got = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 380).where("held_out").collect()
    assert len(got) == 20 and all(r["score"] > r["base_score"] + 1 for r in got)


def test_suffix_tree_keeps_contexts_with_many_next_words(spark):
    rows = [(i, f"sum n{i % 40} " + "so " * 250) for i in range(400)] + [(900, "sum n7 so")]
    got = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 900).where("held_out").first()
    # Each number has a chance of 1 / 40 after "sum", and of about 1 / 10,000 among all words.
    assert got["score"] - got["base_score"] > 2


def test_words_that_never_followed_a_common_one_stay_unlikely(spark):
    rows = [(i, " ".join(f"so w{j}" for j in range(200_000))) for i in range(3)]
    rows += [(3, " ".join(f"y{i}" for i in range(300)))] + [(i + 4, f"so y{i}") for i in range(300)]
    got = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 3).where("held_out").collect()
    assert len(got) == 300 and all(r["n_known"] == 3 and r["score"] < r["base_score"] for r in got)


def test_single_word_scores(spark, corpus, rows):
    def tokens(text):
        return [*re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text)), None]

    held_out = {doc for doc, _ in rows if doc is not None and doc % 3 == 0}
    counts = Counter(x for doc, text in rows if doc not in held_out for x in tokens(text))
    total = counts.total()
    want = [
        (doc, doc in held_out, len(tokens(text)), sum(counts[x] > 0 for x in tokens(text)), total,
         round(sum(np.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens(text)), 4))
        for doc, text in rows
    ]
    got = suffix_tree.score_texts(corpus, F.col("doc_id") % 3 == 0)
    assert results(got.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.round("base_score", 4))) == sorted(want, key=str)


def test_suffix_tree_scores_by_plain_counting(spark):
    rng = np.random.default_rng(3)
    texts = [[f"w{x}" for x in np.cumsum(rng.zipf(1.7, 60)) % 90] for _ in range(300)]
    got = suffix_tree.score_texts(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string"), F.col("doc_id") >= 250)
    single, after = Counter(), defaultdict(Counter)
    places = [[(x, [tuple(text[i - n : i]) for n in (1, 2, 3) if n <= i]) for i, x in enumerate([*text, None])] for text in texts]
    for word, states in (x for text in places[:250] for x in text):
        single[word] += 1
        for state in states:
            after[state][word] += 1
    base = {x: (single[x] + 1) / (single.total() + len(single) + 1) for text in places for x, _ in text}

    def kept(follow):
        total = follow.total()
        return total > 1 and sum(n * np.log(n / total / base[x]) for x, n in follow.items()) - (len(follow) - 1) / 2 >= 2

    tree = {state: follow for state, follow in after.items() if kept(follow)}
    assert {len(x) for x in tree} == {1, 2, 3}
    want = {}
    for doc, text in enumerate(places):
        want[doc] = 0
        for word, states in text:
            chance = base[word]
            for follow in (tree[x] for x in states if x in tree):
                chance = (max(follow[word] - 0.75, 0) + 0.75 * len(follow) * chance) / follow.total()
            want[doc] += np.log10(chance)
    # Chances are rounded, and so a context at the edge may be judged otherwise.
    assert sum(abs(r["score"] - want[r["doc_id"]]) < 0.2 for r in got.collect()) >= 290


def test_suffix_tree_shuffles_each_token_once(spark):
    rng = np.random.default_rng(4)
    texts = [(i, " ".join(f"word{x}" for x in rng.zipf(1.3, 500) % 100_000)) for i in range(1200)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(4).localCheckpoint()
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    on_disk = lambda: sum(os.path.getsize(os.path.join(at, x)) for folder in folders for at, _, files in os.walk(folder) for x in files if x.startswith("shuffle_"))
    before = on_disk()
    scores = suffix_tree.score_texts(documents, F.col("doc_id") % 7 == 2)
    assert scores.count() == 1200
    assert on_disk() - before < 1.5 * sum(len(x) for _, x in texts)


def test_held_out_texts_leave_training_scores_alone(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(50)]
    alone, asked = (spark.createDataFrame(x, "doc_id long, text string") for x in (rows, rows + [(i + 100, x) for i, x in rows]))
    scores = [results(suffix_tree.score_texts(x, F.col("doc_id") >= 100).where("NOT held_out").select("doc_id", "score")) for x in (alone, asked)]
    assert scores[0] == scores[1]


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ba", "ke", "mi", "so"]) for _ in range(3))
    rows = [(i, " ".join([word() for _ in range(30)] + (["horrid"] if i % 4 == 0 else [])), "a", "en") for i in range(800)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(500)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), labels).collect()}
    assert sum((i in kept) == (i % 4 != 0) for i in range(500, 800)) >= 290


def test_empty_tables(corpus, workdir):
    none = corpus.limit(0)
    labels = none.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    frames = [
        substrings.remove_repeated_strings(none), passages.remove_repeated_passages(none), fingerprints.compare_fingerprints(none),
        near_duplicates.duplicate_classes(none), mixing.plan_mix(none), mixing.mix_documents(none), quality.keep_good(none, labels),
        suffix_tree.score_texts(none, F.lit(False)), search.top_products(none.selectExpr("doc_id AS vec_id", "array(1L) AS vector"), F.lit(True)),
    ]
    assert [x.count() for x in frames] == [0] * len(frames)
