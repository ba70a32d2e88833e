"""Removal of recurring passages, compared with a count of every string of the threshold's length."""

import random
from collections import Counter

import pytest

from hearthmart.llm.passages import remove_recurring

SCHEMA = "doc_id long, text string, kept string, start int"


def plain(texts, length):
    """What remains of each text when every string was counted on its own."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    result = []
    for r in raw:
        gone = set()
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone.update(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        result.append((bytes(b for i, b in enumerate(r) if i not in gone), len(gone), runs))
    return result


def texts(seed, length):
    """Made-up texts with shared passages around the threshold, copies with changes, repeats and accents."""
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choice("abcdeé ü\n") for _ in range(n))

    shared = [prose(rng.choice([length - 6, length // 2, length, 2 * length, 5 * length])) for _ in range(12)]
    made = [prose(rng.randrange(200)) + rng.choice(shared) + prose(rng.randrange(9)) + rng.choice(shared) for _ in range(60)]
    long = prose(1500)
    for _ in range(20):
        at = rng.randrange(1400)
        made.append(long[:at] + prose(3) + long[at + 3:])
    return [*made, "a" * 400, "ab" * 150, None, "", "short", made[0], made[0], prose(length), shared[3]]


@pytest.mark.parametrize(("seed", "length"), [(1, 200), (2, 40), (3, 24)])
def test_removed_bytes_equal_those_of_a_full_count(spark, seed, length):
    made = texts(seed, length)
    docs = spark.createDataFrame([(i, t, "mine", 0) for i, t in enumerate(made)], SCHEMA).repartition(5)
    rows = {r["doc_id"]: r for r in remove_recurring(docs, length).collect()}
    assert len(rows) == len(made)
    for i, (kept, n, runs) in enumerate(plain(made, length)):
        removed = rows[i]["removed"]
        assert (bytes(rows[i]["kept"]), sum(r["end"] - r["start"] for r in removed), len(removed)) == (kept, n, runs)


def test_long_texts_repeated_rows_and_repeated_ids(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(2_300_000))
    passage = long[1_048_400:1_048_800]
    rows = [(1, long), (2, "before " + passage + " after"), (3, "x" * 10), (3, "own text " * 4), (None, None),
            (None, passage[:199]), (4, passage[:150]), (4, passage[:150])]
    docs = spark.createDataFrame([(i, t, "mine", 0) for i, t in rows], SCHEMA)
    found = sorted((r["doc_id"] or 0, len(r["kept"]), len(r["removed"])) for r in remove_recurring(docs).collect())
    assert found == sorted([(1, len(long) - 400, 1), (2, 13, 1), (3, 10, 0), (3, 36, 0), (0, 0, 0), (0, 199, 0),
                            (4, 150, 0), (4, 150, 0)])
    assert remove_recurring(docs.limit(0)).count() == 0
