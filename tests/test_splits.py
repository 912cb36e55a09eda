"""Row assignments of a split lead each reading back to its split. All readings are made up for the tests."""

from __future__ import annotations

from meterlens.operators import splitting


def test_assignments_give_back_each_rows_split(spark):
    rows = spark.createDataFrame([(f"m{i % 20}", None if i % 3 else i, i // 20) for i in range(60)], "meter string, value int, hour int")
    known = splitting.add_split_column(rows, splitting.group_split(rows, "meter"), "meter")
    assert {r.split: r["count"] for r in known.groupBy("split").count().collect()} == {"train": 42, "valid": 9, "test": 9}
    again = splitting.recover_split(rows.withColumn("value", rows.value.cast("long")), known)
    assert sorted(again.select(*known.columns).collect(), key=str) == sorted(known.collect(), key=str)


def test_folds_balance_meters_of_one_size(spark):
    """Meters with a common prefix and equal row counts are dealt in order of their ids."""
    rows = spark.createDataFrame([(f"MAKER-{i:03d}",) for i in range(100) for _ in range(3)], "meter string")
    folds = {r.meter: (r.n_rows, r.fold) for r in splitting.group_kfold(rows, "meter", 5).collect()}
    assert folds == {f"MAKER-{i:03d}": (3, i % 5) for i in range(100)}
