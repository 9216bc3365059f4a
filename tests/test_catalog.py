from collections import Counter

from gatehouse.plans import refresh_jobs
from gatehouse.sources.catalog import attach_folder, materialize, table_scan
from tests.conftest import sf_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_full_and_short_names_read_the_same_rows(spark):
    data = sf_dir("sf0.001")
    attach_folder(spark, data, "trips_db", ["taxi_trips"])
    full = table_scan(spark, "spark_catalog.trips_db.taxi_trips")
    short = table_scan(spark, "taxi_trips", "spark_catalog", "trips_db")
    source = spark.read.parquet(data + "/taxi_trips.parquet")
    assert full.schema == source.schema
    assert bag(full) == bag(short) == bag(source)
    spark.catalog.setCurrentDatabase("default")


def test_preview_sets_session_defaults(spark):
    rows = refresh_jobs.trips_preview(spark, sf_dir("sf0.001"), "spark_catalog", "preview_db").collect()
    assert spark.catalog.currentDatabase() == "preview_db"
    assert len(rows) == 5
    source = bag(spark.read.parquet(sf_dir("sf0.001") + "/taxi_trips.parquet"))
    assert not Counter(tuple(r) for r in rows) - source
    spark.catalog.setCurrentDatabase("default")


def test_storing_twice_gives_the_same_table(spark, scratch):
    trips = spark.read.parquet(sf_dir("sf0.001") + "/taxi_trips.parquet")
    first = bag(materialize(trips, "stored_trips", scratch + "/stored_trips"))
    second = materialize(trips, "stored_trips", scratch + "/stored_trips")
    assert bag(second) == first == bag(trips)
    assert second.schema == trips.schema


def test_attaching_another_folder_repoints_the_table(spark):
    attach_folder(spark, sf_dir("sf0.001"), "switch_db", ["taxi_trips"])
    attach_folder(spark, sf_dir("sf0.001"), "switch_db", ["taxi_trips"])
    assert spark.read.table("switch_db.taxi_trips").count() == spark.read.parquet(sf_dir("sf0.001") + "/taxi_trips.parquet").count()
    attach_folder(spark, sf_dir("sf0.01"), "switch_db", ["taxi_trips"])
    assert spark.read.table("switch_db.taxi_trips").count() == spark.read.parquet(sf_dir("sf0.01") + "/taxi_trips.parquet").count()
