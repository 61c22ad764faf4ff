import random
from collections import defaultdict

import pytest

from creatorlens.llm import mixing
from tests.llm.corpus import made_up_words


def test_raking_meets_all_marginals():
    cells = {("a", "x", "t"): 90.0, ("a", "y", "t"): 5.0, ("b", "x", "t"): 3.0, ("b", "y", "u"): 2.0}
    targets = [{"a": 0.5, "b": 0.5}, {"x": 0.6, "y": 0.4}, {"t": 0.8, "u": 0.2}]
    weights = mixing.rake(cells, targets)
    for d, target in enumerate(targets):
        for value, share in target.items():
            assert sum(m * weights[k] for k, m in cells.items() if k[d] == value) == pytest.approx(share, abs=1e-4)


def test_sample_comes_near_the_targets_and_odd_rows_stay(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(made_up_words(rng, 30)), rng.choice(["big", "big", "big", "small"]), rng.choice(["en", "en", "fr"]), 1.0)
            for i in range(6000)]
    odd = [(None, None, None, None, None), (6001, "", "big", None, 0.0), (6001, "", "big", None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string, weight double")
    got = mixing.mix_sources(docs, keep=0.4, targets={"source": {"big": 0.5, "small": 0.5}}).collect()
    assert len(got) == len(rows) + len(odd)
    kept, everything = defaultdict(int), sum(r.mix_tokens for r in got)
    for r in got:
        kept[r.source] += r.mix_tokens * r.mix_kept
    assert kept["big"] / sum(kept.values()) == pytest.approx(0.5, abs=0.04)
    assert sum(kept.values()) / everything == pytest.approx(0.4, abs=0.04)


def test_each_of_many_sources_meets_its_own_target(spark, monkeypatch):
    rows = [(i, "a " * (1 + i % 7), f"s{i % 300 if i % 2 else i % 30}", "en" if i // 300 % 3 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = []
    for most in (mixing.DRIVER_CELLS, 0):
        monkeypatch.setattr(mixing, "DRIVER_CELLS", most)
        got = mixing.mix_sources(docs, targets={"source": {"s299": 0.01}}).collect()
        shares, everything = defaultdict(float), sum(r.mix_tokens for r in got)
        for r in got:
            shares[r.source] += r.mix_tokens * r.mix_weight / everything
        assert len(got) == len(rows) and shares["s299"] == pytest.approx(0.01, abs=1e-5)
        found.append({r.doc_id: (r.mix_weight, r.mix_probability) for r in got})
    for i, pair in found[0].items():
        assert found[1][i] == pytest.approx(pair, rel=1e-3)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert mixing.mix_sources(none).count() == 0
