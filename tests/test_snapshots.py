"""Snapshot differences, catalogue deletions and publishing."""

import pytest
from pyspark.sql import functions as F

from enrolspark import schema as S
from enrolspark.operators.snapshots import REFERENCES, snapshot_changes, stamp_changes
from enrolspark.plans import snapshots as P
from enrolspark.session import new_output_dir
from enrolspark.sources import sinks
from enrolspark.sources.tables import load_db


def test_changes_and_stamps(spark):
    schema = "id long, name string, phone string, updated_at long"
    before = spark.createDataFrame([(1, "a", None, 1), (2, "b", "x", 1), (3, "c", "x", 1), (4, "d", None, 1)], schema)
    after = spark.createDataFrame([(1, "a", None, 9), (2, "B", None, 9), (4, "d", "", 9), (5, "e", None, 9)], schema)
    got = {r.row_id: (r.change, r.changed_columns) for r in snapshot_changes({"t": before}, {"t": after}).collect()}
    assert got == {2: ("updated", ["name", "phone"]), 3: ("deleted", None), 4: ("updated", ["phone"]), 5: ("inserted", None)}
    assert snapshot_changes({"t": after}, {"t": after}).isEmpty()
    back = {r.row_id: r.change for r in snapshot_changes({"t": after}, {"t": before}).collect()}
    assert back == {2: "updated", 3: "inserted", 4: "updated", 5: "deleted"}
    assert {r.id: r.updated_at for r in stamp_changes(before, after).collect()} == {1: 1, 2: 9, 4: 9, 5: 9}


@pytest.mark.parametrize("where", ["root", "odd"])
def test_retired_rows_leave_no_reference(spark, request, where):
    root, out = request.getfixturevalue(where), new_output_dir(spark, "retired")
    got = {(r.table_name, r.row_id): r for r in P.retire_catalogue_rows(spark, root, out_dir=out).collect()}
    db = {n: [r.asDict() for r in t.collect()] for n, t in load_db(spark, root, S.SNAPSHOT_TABLES).items()}
    classes = {r["id"] for r in db["course_classes"] if r["status"] == "closed"}
    left = [r for r in db["course_classes"] if r["id"] not in classes]
    courses = {r["id"]: sum(c["course_id"] == r["id"] for c in left) for r in db["courses"] if not r["is_active"]}
    gone = {"course_classes": classes, "courses": {i for i, n in courses.items() if not n},
            "staff_accounts": {r["id"] for r in db["staff_accounts"] if not r["is_active"]}}
    listed = {(t, i) for t, ids in gone.items() for i in ids} | {("courses", i) for i in courses}
    assert got.keys() == listed and classes
    after = sinks.read_published(spark, out, [*REFERENCES, "registrations", "consultations"])
    for t, ids in gone.items():
        assert {r.id for r in after[t].collect()} == {r["id"] for r in db[t]} - ids
        for i in ids:
            named = sum(r[c] == i for u, c in REFERENCES[t] for r in (left if u == "course_classes" else db[u]))
            assert (got[t, i].outcome, got[t, i].references_cleared) == ("deleted", named)
    assert {i: got["courses", i].blocking_classes for i in courses} == courses
    for t, places in REFERENCES.items():
        for u, column in places:
            want = {r["id"]: None if r[column] in gone[t] else r[column] for r in (left if u == "course_classes" else db[u])}
            assert {r.id: r[column] for r in after[u].select("id", column).collect()} == want


def test_incomplete_snapshots_are_not_read(spark):
    path = new_output_dir(spark, "half")
    spark.range(3).write.parquet(f"{path}/customers.parquet")
    with pytest.raises(ValueError, match="no complete snapshot"):
        sinks.read_published(spark, path, ["customers"])
    full = sinks.publish_tables(spark, {"customers": spark.range(3)}, new_output_dir(spark, "full"))
    assert sinks.read_published(spark, full, ["customers"])["customers"].agg(F.sum("id")).first()[0] == 3
