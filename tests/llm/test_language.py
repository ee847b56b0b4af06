"""Language identification: the kernel against plain sets, and accuracy on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from balanza.llm import language

SOUNDS = {"xa": ["ka", "to", "ri"], "xb": ["ka", "to", "schu"], "xc": ["é", "lo", "ri"], "xd": ["漢", "字", "文"]}


def made_up(lang, size, rng):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(size))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up languages, the first ten times as common; also copies, odd texts, NULLs and a very long text."""
    rng = random.Random(2)
    rows = [(i, made_up(x, rng.choice([4, 30, 300]), rng), x, x) for i, x in enumerate(["xa"] * 2000 + ["xb", "xc", "xd"] * 200)]
    rows += [(5000 + i, rows[0][1], "xa", None) for i in range(500)]
    rows += [(6000, None, "xa", None), (6001, "12 - 34", "xb", None), (6002, "", None, None), (None, "katori kato", None, None), (6003, made_up("xd", 200_000, rng), "xa", "xd")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")


def test_held_out_texts(documents):
    model = language.train(documents.where("doc_id % 4 != 2"))
    got = language.predict(documents, model).select("document.doc_id", "document.lang_pred", "lang_pred", "score").toDF("doc_id", "true", "found", "score").collect()
    assert len(got) == documents.count() and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["true"] and r["doc_id"] % 4 == 2]
    assert sum(r["true"] == r["found"] for r in held) > 0.98 * len(held)
    answers = {r["doc_id"]: (r["found"], r["score"]) for r in got}
    assert all(answers[i] == ("und", 0) for i in (6000, 6001, 6002)) and answers[6003][0] == "xd"
    assert len({answers[i] for i in [0, *range(5000, 5500)]}) == 1


def test_nothing_to_learn_from(documents):
    assert language.train(documents.limit(0)) is None
    assert language.train(documents.where("doc_id = 6001")) is None
    assert {r["lang_pred"] for r in language.predict(documents.limit(5), None).collect()} == {"und"}
    assert language.predict(documents.limit(0), None).count() == 0


def test_kernel_counts_shared_runs_of_bytes(monkeypatch):
    texts = ["Abc abd", "", "xé", "bcabc" * 3, "a", "漢字 abc"]
    folded = ["".join(x.lower() if x.isalpha() else " " for x in text).encode() for text in texts]
    sets = [{x[i : i + n] for n in range(1, 5) for i in range(len(x) - n + 1)} for x in folded]
    for size in (1 << 20, 3):  # in one piece, and cut into pieces that n-grams cross
        monkeypatch.setattr(language, "SLICE_BYTES", size)
        marks = np.vstack([x.copy() for *_, x in language.presence(pa.array(texts))])
        assert (marks @ marks.T).astype(int).tolist() == [[len(a & b) for b in sets] for a in sets]
