"""Vector codes, compared with rounds that compare every part with every entry in whole numbers."""

import math

import numpy as np
import pytest

from hearthmart.llm.vector_codes import encode_vectors, nearest_entries


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of plain Lloyd rounds over (id, vector) pairs."""
    points = [(i, [math.floor(4096 * x) for x in v]) for i, v in vectors
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(points[0][1]) // parts
    cut = [[v[k * width:(k + 1) * width] for k in range(parts)] for _, v in points]
    books = [[cut[i][k] for i in sorted(range(len(points)), key=lambda i: points[i])[:entries]] for k in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for k in range(parts):
            own = [nearest(c[k], books[k])[1] for c in cut]
            for e in set(own):
                members = [c[k] for c, o in zip(cut, own) if o == e]
                books[k][e] = [sum(column) // len(members) for column in zip(*members)]
    final = [[nearest(c[k], books[k]) for k in range(parts)] for c in cut]
    return sorted((i, [e for _, e in f], sum(d for d, _ in f)) for (i, _), f in zip(points, final)), books


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    vectors = [(i, [round(x, 2) for x in rng.normal(0, 0.3, 8).tolist()]) for i in range(n)]
    vectors += [(n, vectors[0][1]), (n + 1, vectors[0][1]), (n + 2, [0.0] * 8), (n + 3, None), (n + 4, [None] * 8),
                (n + 5, [float("nan")] * 8), (n + 6, [float("inf")] * 8), (n + 7, vectors[3][1]), (n + 7, vectors[3][1])]
    rows = spark.createDataFrame([(i, v, "mine") for i, v in vectors], "vec_id long, embedding array<float>, point string")
    as_floats = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in vectors]
    coded, books = encode_vectors(rows.repartition(4), parts=4, entries=16, rounds=6)
    expected, expected_books = plain(as_floats, 4, 16, 6)
    assert books.tolist() == expected_books
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in coded.collect()) == expected
    assert coded.columns == ["vec_id", "point", "embedding", "code", "error"]


def test_empty_tables_and_uneven_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    assert encode_vectors(rows.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(rows, parts=2)


def test_parts_whose_entry_stayed_compare_only_moved_entries():
    points, book = np.array([[5], [0]]), np.array([[4], [6], [5]])
    code, distance = nearest_entries(points, book, np.array([False, False, True]), np.array([0, 0]), np.array([1, 16]))
    assert (code.tolist(), distance.tolist()) == ([2, 0], [0, 16])
