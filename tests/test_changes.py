"""Changes between two exports, on small tables with repeats, nulls and a column that only one export has."""

from __future__ import annotations

from carecascade.plans.changes import compare_exports
from carecascade.sources.editions import read_edition

PEOPLE = "patient string, outcome string, weight double"


def test_changes_are_counted_and_published(spark, tmp_path):
    earlier = {"pat": spark.createDataFrame([("a", "20", 1.0), ("b", None, 2.0), ("c", "20", 3.0), ("d", "20", None)], PEOPLE),
               "vis": spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "patient string, day int")}
    later = {"pat": spark.createDataFrame([("a", "30", 1.5), ("b", "20", 2.0), ("d", "20", None), ("e", None, None)], PEOPLE),
             "vis": spark.createDataFrame([("a", 1, None), ("b", None, None), ("b", 4, "x"), ("b", 4, "x")], "patient string, day int, note string")}
    got = {tuple(r)[:3]: r.rows for r in compare_exports(earlier, later, {"pat": "patient"}, f"{tmp_path}/there").collect()}
    assert got == {("pat", "added", None): 1, ("pat", "removed", None): 1, ("pat", "changed", None): 2, ("pat", "changed", "outcome"): 2,
                   ("pat", "changed", "weight"): 1, ("vis", "added", None): 1, ("vis", "removed", None): 1}
    values = {tuple(r) for r in read_edition(spark, f"{tmp_path}/there", "pat_values").collect()}
    assert values == {("a", "outcome", "20", "30"), ("a", "weight", "1.0", "1.5"), ("b", "outcome", None, "20")}
    rows = {tuple(r) for r in read_edition(spark, f"{tmp_path}/there", "vis_rows").collect()}
    assert rows == {("c", 3, None, "removed"), ("b", 4, "x", "added")}
    back = {tuple(r)[:3]: r.rows for r in compare_exports(later, earlier, {"pat": "patient"}, f"{tmp_path}/back").collect()}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {(table, swapped[change], column): n for (table, change, column), n in got.items()}


def test_equal_exports_have_no_changes(spark, tmp_path):
    same = {"pat": spark.createDataFrame([("a", None, 1.0)], PEOPLE)}
    assert compare_exports(same, same, {"pat": "patient"}, str(tmp_path)).count() == 0
