import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorlens.llm import quality
from tests.llm.corpus import ODD_TEXTS, made_up_words


def test_held_out_documents_are_told_apart(spark):
    rng, rows, marks = random.Random(8), [], []
    for i in range(1500):
        words = made_up_words(rng, rng.randint(20, 80))
        bad = rng.random() < 0.25
        if bad:
            words = rng.choice([[w.upper() + "!!" for w in words], [w for w in words for _ in range(4)]])
        rows.append((i, " ".join(words), 1))
        marks.append((i, int(not bad)))
    rows += [(2000 + i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = spark.createDataFrame(marks + [(5, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels, F.col("doc_id") % 3 == 1).collect()
    got = {r.doc_id: r for r in scored}
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    held = [(got[i].predicted, mark) for i, mark in marks if i % 3 == 1]
    assert np.mean([a == b for a, b in held]) > 0.97
    assert got[2000].score == got[2001].score


@pytest.mark.parametrize("common", [1 << 20, 100])
def test_words_of_one_form_are_told_apart(spark, monkeypatch, common):
    """Invented texts whose quality shows in their vocabulary only: every word has a twin of the same form."""
    monkeypatch.setattr(quality, "COMMON", common)
    rng = random.Random(12)
    endings = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(300)]
    good = [rng.random() < 0.5 for _ in range(1200)]
    docs = spark.createDataFrame([(i, " ".join(("fi" if g else "ki") + e for e in rng.choices(endings, k=40)))
                                  for i, g in enumerate(good)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels, F.col("doc_id") % 3 == 1).where("held_out").collect()
    assert np.mean([r.predicted == good[r.doc_id] for r in scored]) > 0.97


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, none).collect()] == [0.5]
    assert quality.score_quality(docs.limit(0), none).count() == 0
