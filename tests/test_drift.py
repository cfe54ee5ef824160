"""Schema drift: flattening snapshots and ordering removal issues."""

from __future__ import annotations

import datetime as dt
import json

from haulkpi.operators import drift
from haulkpi.sources.tables import SCHEMA_SNAPSHOTS_SCHEMA


def snap(types):
    return json.dumps({"types": types}, indent=2)


# Made-up schema snapshots for the test.
BASELINE = snap([
    {"kind": "OBJECT", "name": "Ticket", "fields": [{"name": "id"}, {"name": "net"}]},
    {"kind": "OBJECT", "name": "Truck", "fields": [{"name": "id"}]},
    {"kind": "OBJECT", "name": "Empty", "fields": []},
    {"kind": "SCALAR", "name": "Date", "fields": None},
])
CANDIDATE = snap([{"kind": "OBJECT", "name": "Ticket", "fields": [{"name": "id"}, {"name": "gross"}]}])


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA_SNAPSHOTS_SCHEMA)


def test_breaking_changes_order(spark):
    df = frame(spark, [(1, "t1", dt.datetime(2026, 1, 1), "baseline", BASELINE),
                       (2, "t1", dt.datetime(2026, 2, 1), "candidate", CANDIDATE)])
    issues = [r.issue for r in drift.schema_breaking_changes(df).orderBy("issue_no").collect()]
    assert issues == ["Type removed: Empty", "Type removed: Truck", "Field removed: Ticket.net",
                      "Field removed: Truck.id"]
    check = drift.schema_check(df).collect()[0]
    assert (check.snapshot_id, check.issues, check.passed) == (2, 4, False)


def test_fields_rules(spark):
    messy = snap([
        {"name": "A", "fields": [{"name": "x"}, {"name": None}, {"name": ""}, {"name": "X"}]},
        {"name": None, "fields": [{"name": "y"}]},
        {"name": "B", "fields": "text"},
        {"name": "A", "fields": [{"name": "z"}]},
        {"name": "E", "fields": []},
    ])
    df = frame(spark, [(1, "t", dt.datetime(2026, 1, 1), "baseline", messy),
                       (2, "t", dt.datetime(2026, 1, 2), "candidate", ""),
                       (3, "t", dt.datetime(2026, 1, 3), "candidate", snap([]))])
    got = sorted((r.snapshot_id, r.type_name, r.field_name) for r in drift.schema_fields(df).collect()
                 if r.field_name is not None) + sorted(
        (r.snapshot_id, r.type_name, r.field_name) for r in drift.schema_fields(df).collect() if r.field_name is None)
    assert got == [(1, "A", "z"), (1, "E", None)]
    issues = {(r.snapshot_id, r.issue) for r in drift.schema_breaking_changes(df).collect()}
    assert (2, "Unreadable snapshot") in issues
    assert (3, "Type removed: A") in issues and (3, "Field removed: A.z") in issues


def test_empty_baseline_and_no_baseline(spark):
    df = frame(spark, [(1, "t", dt.datetime(2026, 1, 1), "baseline", snap([])),
                       (2, "t", dt.datetime(2026, 1, 2), "candidate", CANDIDATE),
                       (3, "u", dt.datetime(2026, 1, 2), "candidate", CANDIDATE)])
    assert drift.schema_breaking_changes(df).count() == 0
    assert [r.snapshot_id for r in drift.schema_check(df).collect()] == [2]


def test_drift_between_versions(spark):
    df = frame(spark, [(1, "t", dt.datetime(2026, 1, 1), "baseline", BASELINE),
                       (2, "t", dt.datetime(2026, 2, 1), "candidate", CANDIDATE),
                       (3, "t", dt.datetime(2026, 3, 1), "candidate", BASELINE)])
    rows = drift.schema_drift_between_versions(df).orderBy("snapshot_id", "issue_no").collect()
    assert [(r.snapshot_id, r.previous_snapshot_id, r.issue_no, r.issue) for r in rows] == [
        (2, 1, 1, "Type removed: Empty"), (2, 1, 2, "Type removed: Truck"),
        (2, 1, 3, "Field removed: Ticket.net"), (2, 1, 4, "Field removed: Truck.id"),
        (3, 2, 1, "Field removed: Ticket.gross")]


def test_renamed_fields(spark):
    # Made-up schemas: two old names compete for one new one, one changes only in case, one is truly gone.
    before = snap([{"name": "T", "fields": [{"name": n} for n in ("netWeight", "netWeigh", "plant", "id", "hauler", "same")]},
                   {"name": "Gone", "fields": [{"name": "x"}]}])
    after = snap([{"name": "T", "fields": [{"name": n} for n in ("netWeights", "netWeight2", "ID", "yardNumber", "same")]}])
    df = frame(spark, [(1, "t", dt.datetime(2026, 1, 1), "baseline", before), (2, "t", dt.datetime(2026, 1, 2), "candidate", after),
                       (3, "t", dt.datetime(2026, 1, 3), "candidate", ""), (4, "t", dt.datetime(2026, 1, 3), "candidate", before)])
    got = {(r.snapshot_id, r.tenant, r.type_name, r.old_field): (r.new_field, r.edits) for r in drift.renamed_schema_fields(df).collect()}
    assert got == {(2, "t", "T", "netWeight"): ("netWeight2", 1), (2, "t", "T", "netWeigh"): ("netWeights", 2),
                   (2, "t", "T", "plant"): (None, None), (2, "t", "T", "id"): ("ID", 0), (2, "t", "T", "hauler"): (None, None)}
