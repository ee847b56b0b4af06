"""Divergence of sources against a plain version in Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from balanza.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(rows, top_terms):
    used, held, counts = defaultdict(set), Counter(), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        used[lang].add(source)
        counts[lang, source].update(terms_of(text))
        held.update((lang, x) for x in set(terms_of(text)))
    out = []
    for lang, sources in used.items():
        kept = [x for (own, x), n in held.items() if own == lang and n >= 3]

        def shares(count):
            total = sum(count[x] for x in kept) + len(kept)
            return {x: 1 + 1_000_000_000 * (count[x] + 1) // total for x in kept}

        whole = shares(sum((counts[lang, x] for x in sources), Counter()))
        own = {x: shares(counts[lang, x]) for x in sources}
        for source in sources:
            far = lambda q: {x: (own[source][x] - q[x]) ** 2 // q[x] for x in kept}
            pairs = {x: sum(far(own[x]).values()) for x in sources if x != source}
            terms = {x: v for x, v in far(whole).items() if counts[lang, source][x] and own[source][x] > whole[x]}
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, top_terms)):
                order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with odd separators, accents and capitals; some NULL or empty, one source without a kept term."""
    rng = random.Random(9)
    words = ["Ta", "lo", "RI", "éN", "ÉN", "ß", "ku", "漢字", "na1ve", "it's", "x\u001cy", "a_b", " z"] + [f"w{'abcdefgh'[i % 8]}{'qrstuv'[i // 8]}" for i in range(48)]
    rows = []
    for i in range(400):
        source = f"s{int(rng.random() ** 2 * 9)}"
        text = " \n.-"[i % 4].join(rng.choice(words[int(source[1]) : 20 + 5 * int(source[1])]) for _ in range(rng.choice([0, 1, 9, 80])))
        rows.append((text, ["en", "es", None][i % 3], source))
    return rows + rows[:5] + [(None, "en", None), (None, "fr", "only"), ("unique words", "en", "apart"), ("", "de", "a"), ("1 2 3", "de", "b"), ("lo " * 200_000, "es", "s1")]


@pytest.mark.parametrize(("in_block", "terms"), [(64, 10_000), (2, 7)])
def test_divergence(spark, rows, monkeypatch, in_block, terms):
    monkeypatch.setattr(divergence, "SOURCES_IN_BLOCK", in_block)
    monkeypatch.setattr(divergence, "TERMS_IN_BLOCK", terms)
    documents = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, source string, term string, n int")
    got = divergence.source_divergence(documents, top_terms=12).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, got.collect())) == expected(rows, 12)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
