import numpy as np

from creatorlens.llm import embeddings
from tests.llm.corpus import reachable


def brute_force(rows, least):
    links = []
    for k, (i, v, label) in enumerate(rows):
        for j, w, other in rows[k + 1:]:
            if label is None or label != other or any(x is None or not len(x) or None in x for x in (v, w)) or len(v) != len(w):
                continue
            a, b = np.array(v, float), np.array(w, float)
            if np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any() \
                    and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links.append((i, j))
    return links, reachable([r[0] for r in rows], links)


def test_links_are_true_and_nearly_all_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    rng, rows = np.random.default_rng(1), []
    for _ in range(60):
        centre = rng.normal(size=32)
        for _ in range(rng.integers(1, 12)):
            rows.append((len(rows), (centre + rng.normal(size=32) * rng.choice([0, 0.05, 0.12])).tolist(), int(rng.integers(2))))
    hot = rng.normal(size=32)
    rows += [(len(rows) + k, (hot + rng.normal(size=32) * 0.01 * (k % 3)).tolist(), 1) for k in range(120)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [1.0, 2.0], [1e-30] * 32]
    rows += [(len(rows) + k, v, 1) for k, v in enumerate(odd)] + [(9000, rows[0][1], None), (9001, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [(r.vec_id, r.embedding, r.label) for r in frame.collect()]
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame, 0.98).collect()}
    links, lowest = brute_force(rows, 0.98)
    counts = {i: sum(i in x for x in links) for i in lowest}
    assert set(got) == set(lowest) and all(got[i].n_links <= counts[i] for i in counts)
    assert sum(r.n_links for r in got.values()) >= 0.97 * 2 * len(links)
    assert np.mean([got[i].component_id == lowest[i] for i in lowest]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_duplicates(none).count() == 0
