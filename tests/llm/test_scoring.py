import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorlens.llm import bilinear, scoring
from tests.llm.corpus import ODD_TEXTS, plain_words


def two_languages(rng, n):
    """Invented texts in which the words before a word tell which words may follow."""
    lexicons = [[f"{c}{i}{c}" for i in range(400)] for c in "ab"]
    return [" ".join(rng.choices(rng.choice(lexicons), weights=[1 / (k + 1) for k in range(400)], k=rng.randint(5, 80)))
            for _ in range(n)]


def test_all_contexts_are_normalised():
    rng = np.random.default_rng(1)
    chances = rng.dirichlet(np.ones(30))
    near, far, total = bilinear.Bilinear.start(chances).tables()
    chance = np.exp(near[:, None, :] + far[None, :, :] - total[:, :, None])
    assert np.allclose(chance.sum(axis=2), 1, atol=1e-4)


@pytest.mark.parametrize("common", [1 << 18, 200])
def test_scores_against_plain_counts(spark, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON", common)
    texts = two_languages(random.Random(7), 3000) + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, count int").coalesce(1)
    held_out = F.col("doc_id") % 5 == 1
    got = {r.doc_id: r for r in scoring.score_texts(docs, held_out).collect()}
    words = [[*plain_words(t), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in enumerate(words):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].held_out == (i % 5 == 1) and got[i].score < 0
    held = [got[i] for i in range(3000) if i % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_words_in_capitals_count_as_the_same_words(spark):
    docs = spark.createDataFrame([(0, "to b OR é"), (2, "TO B or é"), (3, "To b oR É")], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.lit(False)).collect()}
    # 15 tokens of 6 kinds: to, b, or and the end three times, é twice and É, which is no letter A-Z, once.
    same = 4 * math.log10(3.5 / 18.5)
    assert [got[i].base_score for i in (0, 2, 3)] == pytest.approx(
        [same + math.log10(2.5 / 18.5)] * 2 + [same + math.log10(1.5 / 18.5)], rel=1e-9)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score_texts(none, F.lit(False)).count() == 0
