import random
import re
from collections import Counter, defaultdict

import pytest

from creatorlens.llm import phrases
from tests.llm.corpus import ODD_TEXTS


def by_hand(docs, top, least, longest):
    """The same collocations from plain Python counts of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[k: k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 80 * a for q, b in found.items() if len(q) > len(p)
                   and any(q[k: k + len(p)] == p for k in range(len(q) - len(p) + 1))):
                continue
            score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_docs(seed, count):
    """Invented texts with fixed phrases, repeated words and odd breaks."""
    rng = random.Random(seed)
    usual = ["a", "b", "Cc", "été", "d-e", "的", "x\xa0y"] + [f"w{k}" for k in range(300)]
    fixed = ["new york", "New York City hall", "b b b", "c\td  e f", "one. two", "one two three four five"]
    docs = []
    for _ in range(count):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else usual[min(int(rng.paretovariate(0.6)), len(usual)) - 1]
                 for _ in range(rng.randint(0, 60))]
        docs.append((rng.choice([" ", "  ", " ", ", ", "\n"]).join(parts), rng.choice(["en", "en", "en", "fr", None, ""])))
    return docs + [(t, "en") for t in ODD_TEXTS] + [("same words here", "de")] * 40 + [(None, None)]


@pytest.mark.parametrize("share, bits", [(0.02, 1 << 22), (1.0, 1 << 15)])
def test_phrases_equal_those_of_a_full_count(spark, share, bits):
    docs = made_up_docs(8, 600)
    table = spark.createDataFrame([(*d, "x", k) for k, d in enumerate(docs)], "text string, lang string, phrase string, n long")
    found = phrases.mine_phrases(table.repartition(6), top=50, least=12, share=share, bits=bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(docs, 50, 12, 4)


def test_failures_of_the_sample_are_made_up_for(spark, monkeypatch):
    passes, count = [], phrases.count_keys
    monkeypatch.setattr(phrases, "count_keys", lambda *args: passes.append(args) or count(*args))
    docs = [("p q r s t", "en")] * 20 + [(f"u{k}", "en") for k in range(30)]
    table = spark.createDataFrame(docs, "text string, lang string")
    found = phrases.mine_phrases(table, top=50, least=20, share=1e-9, bits=1 << 20)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, 50, 20, 4)
    # Three passes over an empty sample, a full one, and one for each length that its failures newly admit.
    assert len(passes) == 3 + 1 + 3


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string"), bits=1 << 20).count() == 0
