"""Fill-in-middle rewriting against a plain version in Python, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from balanza.llm import fill_in_middle as fim


def expected(doc_id, text, rate, suffix_first, units):
    text = text or ""
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if units == "lines" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return doc_id, len(parts), "plain", None, None, text, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of characters of one to four bytes, some with markers or parts of them, empty, NULL and very long."""
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab \n\n\réß漢🙂<PSM>") for _ in range(rng.choice([1, 5, 60, 400]))) for _ in range(300)]
    texts += ["", None, "\n", "\n\n", "no break", "x <P> y\nz", "<S>", "<\nS>\n<", "é", "漢字\n" * 700_000]
    return [(i, x, "clash", "clash") for i, x in enumerate(texts)] + [(3, texts[3], None, None), (None, "a\nb\nc", None, None)]


@pytest.mark.parametrize(("rate", "suffix_first", "units"), [(100, 50, "lines"), (70, 20, "characters"), (0, 50, "lines")])
def test_rewritten_texts(spark, rows, rate, suffix_first, units):
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string, form string")
    got = fim.fill_in_middle(documents, rate, suffix_first, units=units).select(
        "document.doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output",
        fim.restored(F.col("output"), F.col("form")).alias("text"),
    )
    want = [expected(*row[:2], rate, suffix_first, units) for row in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert fim.fill_in_middle(documents.limit(0)).count() == 0


def test_index_of_wide_characters():
    text = "aé漢🙂b" * 5 + "plain"
    index = fim.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.byte_of(np.arange(len(text) + 1)).tolist() == places.tolist()
    assert index.characters_before(places).tolist() == list(range(len(text) + 1))
