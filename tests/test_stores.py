"""Store, mart and lake behaviour on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from housegap.operators import incremental
from housegap.session import work_path
from housegap.sources import marts, partitions, stores
from housegap.streaming import wage_stream

T0 = dt.datetime(2024, 1, 1)


def _wage_rows(spark, rows):
    return spark.createDataFrame(
        [(f"M{c}", c, y, tw, float(tw), None, T0 + dt.timedelta(days=d)) for c, y, tw, d in rows],
        "Area string, Code long, Year long, Total_Wages long, Real_Total_Wages double, "
        "Change_Real_Wage double, written_at timestamp")


def test_upsert_keeps_last_written_and_is_idempotent(spark):
    path = work_path(spark, "store_test")
    stores.write_store(_wage_rows(spark, [(1, 2020, 1, 0), (2, 2020, 2, 0)]), path, "wages")
    batch = _wage_rows(spark, [(2, 2020, 3, 1), (2, 2020, 4, 1), (3, 2020, 5, 1)])
    first = {r.Code: r.Total_Wages for r in stores.upsert_keep_last(spark, path, batch, "wages").collect()}
    assert first == {1: 1, 2: 4, 3: 5}
    again = {r.Code: r.Total_Wages for r in stores.upsert_keep_last(spark, path, batch, "wages").collect()}
    assert again == first


def test_replace_by_key_keeps_batch_repeats(spark):
    target = _wage_rows(spark, [(1, 2020, 1, 0), (2, 2020, 2, 0)])
    batch = _wage_rows(spark, [(2, 2020, 3, 1), (2, 2020, 4, 1), (3, 2020, 5, 1)])
    got = sorted((r.Code, r.Total_Wages) for r in stores.replace_by_key(target, batch).collect())
    assert got == [(1, 1), (2, 3), (2, 4), (3, 5)]


def test_ensure_rebuilds_only_metros_with_gaps_and_rerun_changes_nothing(spark):
    path = work_path(spark, "ensure_test")
    stored = _wage_rows(spark, [(10, 2019, 100, 0), (10, 2020, 110, 0), (10, 2021, 121, 0),
                                (20, 2019, 200, 0), (20, 2020, 220, 0)])
    stores.write_store(stored, path, "wages")
    metros = spark.createDataFrame([(10, "M10", "TX"), (20, "M20", "TX")], "Code long, Area string, Title string")

    def build(scope):
        annual = scope.select("Code", "Area", F.explode(F.array(F.lit(2020), F.lit(2021))).alias("Year"))
        annual = (annual.withColumn("Total_Wages", (F.col("Year") - 2000).cast("long") * 10 + 20)
                  .withColumn("Real_Total_Wages", F.col("Total_Wages").cast("double"))
                  .withColumn("Change_Real_Wage", F.lit(None).cast("double")))
        return annual

    res = incremental.ensure_annual(spark, path, "wages", metros, [2020, 2021], build, lambda annual: annual)
    assert [(r.Code, r.Year) for r in res.missing_keys.collect()] == [(20, 2021)]
    got = {(r.Code, r.Year): r for r in res.annual.collect()}
    assert got[(10, 2020)].Total_Wages == 110 and got[(10, 2021)].Total_Wages == 121
    assert got[(20, 2020)].Total_Wages == 220 and got[(20, 2021)].Total_Wages == 230
    # The first rebuilt year keeps a real change against the stored 2019 row.
    assert round(got[(20, 2020)].Change_Real_Wage, 6) == 10.0
    again = incremental.ensure_annual(spark, path, "wages", metros, [2020, 2021], build, lambda annual: annual)
    assert again.missing_keys.count() == 0
    assert sorted(map(tuple, again.annual.collect())) == sorted(map(tuple, res.annual.collect()))


def test_marts_init_keeps_existing_rows(spark):
    out = work_path(spark, "marts_test")
    first = marts.init_marts(spark, out).collect()
    assert all(r.created for r in first) and {r.mart for r in first} == set(marts.MART_SCHEMAS)
    assert [(r.position, r.column_name, r.column_type) for r in first if r.mart == "wages_metrics"] == [
        (1, "Area", "string"), (2, "Code", "bigint"), (3, "Year", "bigint"), (4, "Quarter", "bigint"),
        (5, "Total_Wages", "bigint")]
    batch = spark.createDataFrame([("A", 1, 2020, 1, 1)], "Area string, Code long, Year long, Quarter long, Total_Wages long")
    marts.replace_by_key(spark, out, "wages_metrics", batch)
    second = {r.mart: (r.created, r.rows) for r in marts.init_marts(spark, out).collect()}
    assert second["wages_metrics"] == (False, 1)


def test_a_stopped_write_changes_nothing(spark):
    path = work_path(spark, "stopped_test")
    stores.write_store(_wage_rows(spark, [(1, 2020, 1, 0)]), path, "wages")
    # What a write leaves that was stopped before its commit: rows, and a draft of the commit file.
    _wage_rows(spark, [(1, 2020, 9, 0)]).withColumn("_part", F.lit("2020")).write.partitionBy("_part").parquet(f"{path}/rows-stopped")
    spark.createDataFrame([("{",)], "value string").coalesce(1).write.text(f"{path}/commits/draft-rows-stopped")
    assert [r.Total_Wages for r in stores.read_store(spark, path, "wages").collect()] == [1]
    stores.upsert_keep_last(spark, path, _wage_rows(spark, [(1, 2020, 2, 1)]), "wages")
    assert [r.Total_Wages for r in stores.read_store(spark, path, "wages").collect()] == [2]


def test_rows_of_other_partitions_are_refused(spark):
    path = work_path(spark, "refused_test")
    rows = _wage_rows(spark, [(1, 2020, 1, 0)])
    with pytest.raises(ValueError, match="2020"):
        partitions.write_partitions(rows, path, ["Year"], {"2019"})
    assert partitions.current_partitions(spark, path) is None


def test_a_stream_write_stopped_before_its_commit_loses_nothing(spark, monkeypatch):
    path = work_path(spark, "stream_test")
    shape = "file_name string, first_row long, v long"
    wage_stream.upsert_detail(spark, path, spark.createDataFrame([("C0001_2020_1.csv", 0, 1), ("C0002_2020_1.csv", 0, 2)], shape))
    late = spark.createDataFrame([("C0002_2020_1.csv", 0, 3), ("C0003_2021_1.csv", 0, 4)], shape)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(partitions.json, "dumps", stop)
        wage_stream.upsert_detail(spark, path, late)
    assert {r.Code: r.Total_Wages for r in wage_stream.read_detail(spark, path).collect()} == {10: 1, 20: 2}
    wage_stream.upsert_detail(spark, path, late)
    assert {r.Code: r.Total_Wages for r in wage_stream.read_detail(spark, path).collect()} == {10: 1, 20: 3, 30: 4}
