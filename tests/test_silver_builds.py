import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.plans import silver_builds
from gatehouse.plans.load_jobs import LoadFailed, bronze_trips
from gatehouse.sources.control_store import ControlStore
from tests.test_sinks import ts

HEADER = "tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,pickup_zip,dropoff_zip,notes\r\n"
FILES = "file_id bigint, path string, arrived_at timestamp, body string"


def trip(fare, pickup_zip, distance="1.5"):
    return f"2026-09-01 10:00:00,2026-09-01 10:10:00,{distance},{fare},{pickup_zip},10001,\r\n"


# Made-up uploads for the test: a good date with a bad record, a date with one
# unreadable file of two, a date with unreadable files only, and a file without a date.
UPLOADS = [
    (1, "landing/trips/2026-09-01/a.csv", HEADER + trip("0.10", 10023) + trip("0.20", 10023) + trip("", "") + trip("5", 1, "far")),
    (2, "landing/trips/2026-09-02/b.csv", HEADER + trip("-3.05", 10023)),
    (3, "landing/trips/2026-09-02/b.xlsx", "?"),
    (4, "landing/trips/2026-09-03/c.json", "[{"),
    (5, "landing/trips/2026-09-31/d.csv", HEADER + trip("7", 10023)),
]
FARES = [("2026-09-01", None, 1, None), ("2026-09-01", 10023, 2, 0.3), ("2026-09-02", 10023, 1, -3.05)]


def cycle(spark, root, uploads, day=4, **kwargs):
    store = ControlStore(spark, f"{root}/control")
    store.init()
    files = spark.createDataFrame([(k, path, ts(f"2026-09-{day:02d} 00:00:00"), body) for k, path, body in uploads], FILES)
    return store, lambda: silver_builds.landing_to_silver(
        store, files, f"{root}/bronze", f"{root}/silver", f"run-{day}", f"2026-09-{day:02d} 06:00:00", **kwargs
    )


def bag(df):
    return sorted(((str(r[0]), *tuple(r)[1:]) for r in df.collect()), key=str)


def test_cycle_loads_releases_builds_and_then_fails(spark, scratch):
    store, run = cycle(spark, scratch, UPLOADS)
    with pytest.raises(LoadFailed, match="2026-09-03"):
        run()
    fares = lambda: bag(silver_builds.VersionedTables(spark, f"{scratch}/silver").read(silver_builds.FARES, silver_builds.FARES_SCHEMA))
    assert fares() == sorted(FARES, key=str)
    calls = sorted((str(r.batch_date), r.status, r.row_count) for r in store.completion().collect())
    assert calls == [("2026-09-01", "success", 3), ("2026-09-02", "success", 1), ("2026-09-03", "failed", None)]
    bad = {r.file_id: r.reason for r in spark.read.parquet(store.quarantine_path("trip_files")).collect()}
    assert bad == {3: "unsupported_suffix", 4: "unreadable_body", 5: "no_business_date"}
    assert spark.read.parquet(store.quarantine_path("trip_records")).count() == 1

    trips = bag(bronze_trips(spark, f"{scratch}/bronze"))
    _, again = cycle(spark, scratch, UPLOADS, day=5, raise_on_failure=False)
    again()
    assert fares() == sorted(FARES, key=str) and bag(bronze_trips(spark, f"{scratch}/bronze")) == trips
    assert {r.trigger_run_id for r in store.ledger().collect()} == {"run-4"}

    # A late upload repairs the failed date; only its date is released and built.
    _, late = cycle(spark, scratch, [(6, "landing/trips/2026-09-03/c.json", '[{"fare_amount": 2, "pickup_zip": 5}]')], day=6)
    assert bag(late()) == sorted([*FARES, ("2026-09-03", 5, 1, 2.0)], key=str)


def test_stopped_cycle_is_finished_by_the_next(spark, scratch, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(silver_builds, "trip_fares", lambda trips: 1 / 0)
        store, run = cycle(spark, scratch, UPLOADS[:2])
        with pytest.raises(ZeroDivisionError):
            run()
    assert store.ledger().count() == 2
    _, again = cycle(spark, scratch, [], day=5)
    assert bag(again()) == sorted(FARES, key=str)


def test_sales_are_the_same_in_any_order_of_builds(spark, scratch):
    day = lambda n: dt.date(2026, 9, n)
    orders = spark.createDataFrame([(1, 7, day(1)), (2, 8, day(2)), (3, 7, day(3)), (4, None, day(1))], "o_orderkey long, o_custkey long, batch_date date")
    lines = spark.createDataFrame(
        [(1, 1, 2.0, 9.5), (1, 1, 2.0, 9.5), (2, 1, None, 1.0), (3, 1, 1.0, 1.0), (4, 2, 1.0, None), (9, 1, 1.0, 1.0)],
        "l_orderkey long, l_linenumber int, l_quantity double, l_extendedprice double",
    )
    customers = spark.createDataFrame([(7, "Ann", "TOOLS")], "c_custkey long, c_name string, c_mktsegment string")
    ledger = spark.createDataFrame([("s", day(1)), ("s", day(1)), ("s", day(2)), ("s ", day(3))], "silver_job string, batch_date date")
    want = [
        ("2026-09-01", 1, 1, 2.0, 9.5, 7, "Ann", "TOOLS"), ("2026-09-01", 1, 1, 2.0, 9.5, 7, "Ann", "TOOLS"),
        ("2026-09-01", 4, 2, 1.0, None, None, None, None), ("2026-09-02", 2, 1, None, 1.0, 8, None, None),
    ]
    build = lambda root, dates=None: bag(silver_builds.build_silver_sales(f"{scratch}/{root}", orders, lines, customers, ledger, "s", dates))
    assert build("once") == want
    for dates in ([day(2)], [day(1)], [day(2), day(3)]):
        got = build("steps", dates)
    assert got == want
    assert silver_builds.build_silver_sales(f"{scratch}/none", orders, lines, customers, ledger.where(F.lit(False)), "s").count() == 0


def test_late_dates_correct_the_balances_after_them(spark, scratch):
    day = lambda n: dt.date(2026, 9, n)
    moves = spark.createDataFrame(
        [(day(1), 1, 5, 10.0, None), (day(2), 1, 5, None, 4.0), (day(2), 1, 5, None, 4.0), (day(3), 1, 5, 1.0, 2.0), (day(3), None, 5, None, 1.0), (day(4), 1, 5, 9.0, None)],
        "batch_date date, warehouse_key long, part_key long, pieces_in double, pieces_out double",
    )
    names = spark.createDataFrame([(1, "North")], "warehouse_key long, warehouse_name string")
    ledger = spark.createDataFrame([("s", day(n)) for n in (1, 2, 3)], "silver_job string, batch_date date")
    want = sorted([
        ("2026-09-01", 1, 5, "North", 10.0, 0.0, 10.0), ("2026-09-02", 1, 5, "North", 0.0, 8.0, 2.0),
        ("2026-09-03", 1, 5, "North", 1.0, 2.0, 1.0), ("2026-09-03", None, 5, None, 0.0, 1.0, -1.0),
    ], key=str)
    build = lambda root, dates=None: bag(silver_builds.build_silver_inventory(f"{scratch}/{root}", moves, names, ledger, "s", dates))
    assert build("once") == want
    for dates in ([day(3)], [day(1)], [day(2)], [day(1), day(4)]):
        got = build("steps", dates)
    assert got == want
