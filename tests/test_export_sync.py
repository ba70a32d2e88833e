"""Comparing two exports, on made-up rows."""

import pytest

from hearthmart.operators import exports
from hearthmart.operators.exports import export_changes

ROWS = [(i, f"v{i}", None if i % 7 else 1) for i in range(500)]


@pytest.mark.parametrize("buckets", [1, 64, 1 << 14])
def test_changes_between_two_exports(spark, monkeypatch, buckets):
    monkeypatch.setattr(exports, "BUCKETS", buckets)
    new = [r for r in ROWS if r[0] not in (3, 77)] + [(900, "new", None), (901, None, None)]
    new = [(i, "changed", n) if i in (10, 11) else (i, v, 0) if i == 12 else (i, v, n) for i, v, n in new]
    schema = "id long, value string, note int"
    before = spark.createDataFrame(ROWS + [ROWS[20]] * 2, schema)
    after = spark.createDataFrame(new + [ROWS[20]], schema).select("note", "value", "id").repartition(3)
    found = {tuple(r) for r in export_changes(before, after, "id").collect()}
    assert found == {(3, "deleted"), (77, "deleted"), (900, "inserted"), (901, "inserted"), (10, "updated"), (11, "updated"),
                     (12, "updated"), (20, "updated")}
    assert export_changes(before, before, "id").count() == 0
    assert export_changes(before.limit(0), after, "id").where("change = 'inserted'").count() == len(new)
