import random

import pyarrow as pa

from creatorlens.llm import fingerprints as fp
from tests.llm.corpus import ODD_TEXTS, made_up_words


def brute_force(text):
    """Offsets of the closed syncmers of a text, one k-mer at a time."""
    data, found = text.encode(), []
    for i in range(len(data) - fp.SPAN + 1):
        inner = [int(fp.mix(fp.np.array([int.from_bytes(data[k:k + 8], "little")], fp.np.uint64))[0]) >> 32
                 for k in range(i, i + fp.WINDOW)]
        if min(inner) in (inner[0], inner[-1]):
            found.append(data[i: i + fp.SPAN])
    return found


def test_anchors_are_the_closed_syncmers():
    rng = random.Random(5)
    texts = [" ".join(made_up_words(rng, n)) + "é" for n in (3, 12, 60, 90)] + ODD_TEXTS
    _, offsets = fp.anchors(pa.array(texts, pa.string()))
    for k in range(4):
        assert offsets[k + 1] - offsets[k] == max(1, len(brute_force(texts[k])))
    alone = [fp.fingerprint_texts(pa.array([t], pa.string()))[0] for t in texts]
    assert alone == fp.fingerprint_texts(pa.array(texts, pa.string()))
    assert alone[4] == alone[5] == "" and alone[7] != alone[8]


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(6)
    a, b = (" ".join(made_up_words(rng, 900)) for _ in range(2))
    half = len(a) // 2
    prints = fp.fingerprint_texts(pa.array([a, b, a[:half] + b[:half], a[half:] + a[:half], "z" + a], pa.string()))
    assert fp.likeness(prints[0], prints[0]) == 1 and fp.likeness(prints[0], prints[1]) < 0.02
    assert 0.4 < fp.likeness(prints[0], prints[2]) < 0.6
    assert 0.4 < fp.likeness(prints[0], prints[3]) < 0.6
    assert fp.likeness(prints[0], prints[4]) > 0.98
    docs = spark.createDataFrame([(1, a, b, 5), (1, a, None, 5), (None, "", "", 5)], "doc_id long, text string, other string, near_b int")
    rows = fp.compare_documents(docs, {"other": "b"})
    assert rows.columns == ["doc_id", "fingerprint", "b_fingerprint", "near_b"]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [(1, prints[0], prints[1], fp.likeness(prints[0], prints[1])), (1, prints[0], "", 0.0), (None, "", "", 1.0)], key=str)
    assert {r.fingerprint for r in fp.fingerprint_documents(docs).collect()} == {prints[0], ""}
    assert len(prints[0]) < len(a)
    assert fp.fingerprint_documents(docs.limit(0)).count() == 0


def test_short_texts_that_share_half_are_alike():
    rng, found = random.Random(7), []
    for _ in range(200):
        a, b = ("".join(rng.choices("abcdefgh ", k=rng.randint(60, 77))) for _ in range(2))
        x, y = fp.fingerprint_texts(pa.array([a, a[: len(a) // 2] + b[len(a) // 2:]], pa.string()))
        found.append(fp.likeness(x, y))
    assert min(found) > 0 and 0.25 < sum(found) / len(found) < 0.6
