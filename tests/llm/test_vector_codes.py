import hashlib
import math
import random

import numpy as np
import pytest

from creatorlens.llm import vector_codes


def by_hand(rows, parts, entries, rounds):
    """The same codes from plain Python integers, every entry compared."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[k * size: (k + 1) * size] for k in range(parts)] for _, v, _ in kept]
    books = [[cut[e][k] for e in range(min(entries, len(kept)))] for k in range(parts)]

    def assign(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[k]))

    for _ in range(rounds):
        for k in range(parts):
            groups = {}
            for row in cut:
                groups.setdefault(assign(k, row[k])[1], []).append(row[k])
            for e, group in groups.items():
                books[k][e] = [sum(column) // len(group) for column in zip(*group)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [[assign(k, row[k]) for k in range(parts)] for row in cut]
    errors = [sum(d for d, _ in c) for c in coded]
    return sorted((i, "".join(f"{e:02x}" for _, e in c), error,
                   sum(x for x, (_, _, other) in zip(errors, kept) if other == label), digest)
                  for (i, _, label), c, error in zip(kept, coded, errors))


@pytest.mark.parametrize("scale", [0.05, 1.0, 20_000.0])
def test_codes_equal_those_of_a_full_search(spark, scale):
    rng = random.Random(4)
    centres = [[rng.gauss(0, scale) for _ in range(8)] for _ in range(12)]
    rows = [(k, [x + rng.gauss(0, scale / 5) for x in rng.choice(centres)], rng.choice([None, 1, 2, 3])) for k in range(500)]
    rows += [(500 + k, rows[k % 7][1], 1) for k in range(60)]
    rows += [(-1, None, 1), (-2, [], 1), (-3, [1.0] * 7 + [None], 1), (-4, [float("nan")] * 8, 1), (-5, [float("inf")] * 8, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, error string")
    found = vector_codes.compress_vectors(table.repartition(5), parts=2, entries=64, rounds=3)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 2, 64, 3)


def test_tree_finds_the_lowest_of_equally_near_entries_and_skips_children():
    rng = np.random.default_rng(3)
    for spread, step in ((2, 1), (40, 7), (3_000, 1)):
        entries = rng.integers(-spread, spread, (256, 3)) * step
        parts = np.concatenate([rng.integers(-spread, spread, (400, 3)) * step, entries[::5]])
        index, distance = vector_codes.nearest(vector_codes.build(entries), parts)
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert index.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(rows).count() == 0


def test_vectors_of_unequal_length_are_refused(spark):
    rows = spark.createDataFrame([(1, [1.0] * 6, 2)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(rows)
