"""Vector operators against plain NumPy versions, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from remitflow.llm import vector_codes, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n long, whitened string"


def table(spark, rows):
    """Vectors of (id, entries, label), with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, v, label, "x", 1, "y") for i, v, label in rows], SCHEMA)


def made_up(seed: int, count: int, width: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    return [(i, draw.normal(0, 0.2, width).astype(np.float32).tolist(), None if i % 5 == 0 else i % 3)
            for i in range(count)]


NAN, INFINITE = float("nan"), float("inf")
BROKEN = [(900, None, 1), (901, [], 1), (902, [0.5, None] * 4, 1), (903, [NAN] + [0.5] * 7, 1),
          (904, [0.5] * 7 + [-INFINITE], None), (905, [0.5] * 3, 1), (906, [1e30] * 8, 1)]


@pytest.fixture(scope="module")
def rows():
    good = made_up(1, 300, 8)
    hot = [(1000 + i, good[7][1], 2) for i in range(150)]
    return good + hot


def test_usable_drops_broken_vectors_and_other_lengths(spark, rows):
    kept = vectors.usable(table(spark, rows + BROKEN))
    assert sorted(r.vec_id for r in kept.select("vec_id").collect()) == sorted(r[0] for r in rows)


@pytest.mark.parametrize("subtree", [1, 7, 8192])
def test_trie_finds_the_nearest_entry_of_each_distinct_part(monkeypatch, subtree):
    monkeypatch.setattr(vector_codes, "SUBTREE", subtree)
    draw = np.random.default_rng(3)
    part, entries = draw.integers(-3, 3, (500, 3)), draw.integers(-3, 3, (20, 3))
    leaves, place, weight = vector_codes.distinct_parts(part)
    assert (leaves[place] == part).all() and (np.bincount(place) == weight).all()
    chosen, distance = vector_codes.nearest(leaves, entries)
    every = ((part[:, None] - entries) ** 2).sum(axis=2)
    assert (chosen[place] == every.argmin(axis=1)).all() and (distance[place] == every.min(axis=1)).all()


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows)
    cut = [[[math.floor(x * 256) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)]
           for _, v, _ in rows]
    books = [[vector[p] for vector in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: far(v[p], books[p][e])) for p in range(parts)] for v in cut]
        if turn == rounds:
            break
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, codes) if c[p] == e]
                if mine:
                    books[p][e] = [sum(column) // len(mine) for column in zip(*mine)]
    errors = [sum(far(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)]
    return rows, codes, errors, ",".join(str(x) for book in books for entry in book for x in entry)


def test_codes_match_plain_assignment_and_averaging(spark, rows):
    got = vector_codes.compress(table(spark, rows + BROKEN).repartition(5), parts=4, entries=16).collect()
    got.sort(key=lambda r: r.vec_id)
    want, codes, errors, books = plain_codes(rows, 4, 16, 2)
    assert [r.vec_id for r in got] == [r[0] for r in want]
    assert [r.code for r in got] == ["".join(f"{e:02x}" for e in c) for c in codes]
    assert [r.error for r in got] == errors
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(books.encode()).hexdigest()}
    by_label = {label: sum(e for (_, _, l), e in zip(want, errors) if l == label) for label in (None, 0, 1, 2)}
    assert [r.label_error for r in got] == [by_label[label] for _, _, label in want]


def test_codes_of_few_uneven_and_no_vectors(spark):
    few = vector_codes.compress(table(spark, [(1, [0.1, 0.2, 0.3], None), (1, [0.1, 0.2, 0.3], None)]), parts=2).collect()
    assert [(r.code, r.error, r.label_error) for r in few] == [("0000", 0, 0)] * 2
    assert vector_codes.compress(table(spark, [])).count() == 0


def test_cross_products_from_bit_planes_are_exact():
    draw = np.random.default_rng(5)
    for low, high, count in ((-40, 41, 1000), (5, 6, 3), (-2 ** 40, 2 ** 40, 77)):
        numbers = draw.integers(low, high, (count, 5))
        sums, products = whitening.cross_products(numbers)
        exact = numbers.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitening_matches_plain_covariance(spark, rows):
    got = whitening.whiten(table(spark, rows + BROKEN).repartition(4), components=5).collect()
    got.sort(key=lambda r: r.vec_id)
    grid = np.array([[math.floor(x * 64) + 1_000_000 for x in v] for _, v, _ in sorted(rows)])
    n, centred = len(grid), grid - grid.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ components / np.sqrt(variances))[:, ::-1][:, :5]
    white = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-8)
    assert np.allclose(white.T @ white / n, np.eye(5), atol=1e-9) and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, (variances / variances.sum())[::-1][:5])
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(axis=0))) for row in grid]
    assert [int(r.deviation) for r in got] == exact and {r.n for r in got} == {n}


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whiten(table(spark, [(i, [0.5, 0.25], 1) for i in range(4)])).collect()
    assert [(r.whitened, int(r.deviation)) for r in same] == [([0.0, 0.0], 0)] * 4
    assert whitening.whiten(table(spark, [])).count() == 0
