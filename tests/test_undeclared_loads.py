import csv
import io
import json

from gatehouse.plans import undeclared_loads
from gatehouse.sources.control_store import ControlStore
from tests.test_sinks import ts

FILES = "file_id bigint, path string, arrived_at timestamp, body string"


def load(spark, root, uploads, day=1):
    files = spark.createDataFrame([(k, path, ts(f"2026-09-{day:02d} 00:00:00"), body) for k, path, body in uploads], FILES)
    store = ControlStore(spark, f"{root}/control")
    report = undeclared_loads.load_undeclared(store, files, f"{root}/bronze")
    return store, {tuple(r)[:2]: tuple(r)[2:] for r in report.collect()}


def records(spark, root, kind):
    return [r.asDict() for r in undeclared_loads.loaded_records(spark, f"{root}/bronze", kind).orderBy("file_id", "record_no").collect()]


def test_columns_come_from_the_files_and_later_ones_widen_them(spark, scratch):
    # Made-up uploads for the test.
    uploads = [
        (1, "x/2026-09-01/a.csv", "ID,file_id\r\n1,\r\n 2\r\n"),
        (2, "x/2026-09-01/b.csv", 'id,Note\n3,"a\n""b"""\n'),
        (3, "x/2026-09-01/c.csv", "id,ID\n1,2\n"),
        (4, "x/2026-09-02/d.json", '[{"N": 1, "f": 1.0, "b": true, "s": "", "e": null}, {"n": -2, "o": {"k": [1]}}]'),
        (5, "x/2026-09-02/e.json", '[{"": 1}]'),
        (6, "x/2026-09-02/f.json", '{"a": 1}'),
        (7, "x/g.txt", "a"),
    ]
    store, report = load(spark, scratch, uploads)
    assert report == {
        ("csv", "id"): ("string", 2, 3), ("csv", "file_id"): ("string", 1, 0), ("csv", "note"): ("string", 1, 1),
        ("json", "n"): ("bigint", 1, 2), ("json", "f"): ("double", 1, 1), ("json", "b"): ("boolean", 1, 1),
        ("json", "s"): ("string", 1, 0), ("json", "e"): ("string", 1, 0), ("json", "o"): ("mixed", 1, 1),
    }
    bad = {r.file_id: r.reason for r in spark.read.parquet(store.quarantine_path("undeclared_files")).collect()}
    assert bad == {3: "bad_column_names", 5: "bad_column_names", 6: "unreadable_body", 7: "unsupported_suffix"}
    assert [(r["id"], r["note"]) for r in records(spark, scratch, "csv")] == [("1", None), (" 2", None), ("3", 'a\n"b"')]
    first = records(spark, scratch, "json")
    assert [(r["n"], r["f"], r["b"], r["s"]) for r in first] == [(1, 1.0, True, ""), (-2, None, None, None)]
    assert first[1]["o"].toPython() == {"k": [1]}

    # A later date brings a new column and wider types; nothing stored is lost.
    _, report = load(spark, scratch, [(8, "x/2026-09-03/h.json", '[{"n": 0.5, "b": "yes", "e": 7, "z": 9223372036854775808}]')], day=3)
    assert {k[1]: v[0] for k, v in report.items() if k[0] == "json"} == {
        "n": "double", "f": "double", "b": "mixed", "s": "string", "e": "bigint", "o": "mixed", "z": "double",
    }
    rows = records(spark, scratch, "json")
    assert [(r["file_id"], r["n"], r["e"]) for r in rows] == [(4, 1.0, None), (4, -2.0, None), (8, 0.5, 7)]
    assert [r["b"] and r["b"].toPython() for r in rows] == [True, None, "yes"]
    assert len(records(spark, scratch, "csv")) == 3

    # A newer upload of a path replaces the older one.
    _, report = load(spark, scratch, [(9, "x/2026-09-01/b.csv", "id\n4\n")], day=4)
    assert ("csv", "note") not in report and [r["id"] for r in records(spark, scratch, "csv")] == ["1", " 2", "4"]
