from itertools import combinations

import pytest

from creatorlens.llm import similar
from tests.llm.corpus import ODD_TEXTS, near_copies, plain_words, reachable


def brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = plain_words(text)
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = reachable(list(sets), links)
    return {i: (len(sets[i]), sum(i in x for x in links), low[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent", "seed"), [(4, 85, 1), (5, 80, 2), (1, 80, 3), (2, 60, 4)])
def test_groups_equal_those_of_all_pairs(spark, words, percent, seed):
    rows = list(enumerate(near_copies(seed) + ODD_TEXTS + ODD_TEXTS, start=7))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id)
           for r in similar.similar_documents(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_MEMBERS", 500)
    monkeypatch.setattr(similar, "SAMPLED", 1)
    rows = list(enumerate(near_copies(5, originals=2, copies=80)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id)
           for r in similar.similar_documents(docs, 3, 80).collect()}
    assert got == brute_force(rows, 3, 80)


def test_no_documents(spark):
    assert similar.similar_documents(spark.createDataFrame([], "doc_id long, text string, copies int")).count() == 0
