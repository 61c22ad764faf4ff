"""Stored tables that change part by part, and the loads that change them."""

import datetime as dt

from pyspark.sql import functions as F

from creatorlens.operators import loads
from creatorlens.operators.versions import APPENDS, RECORDS, VersionedTable

OLD, NEW = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)


def now():
    return F.lit("2026-01-01").cast("timestamp")


def rows(spark, ids, parent=0, value="old"):
    return spark.createDataFrame([(f"k{i}", parent, value, OLD, OLD) for i in ids],
                                 "id string, parent int, value string, created_at timestamp, updated_at timestamp")


def batch(spark, ids, parent=0):
    return rows(spark, ids, parent, "new").drop("created_at", "updated_at").withColumn(RECORDS, F.lit(1))


def files(table, spark):
    return {r[0] for r in table.read(spark).select(F.input_file_name()).distinct().collect()}


def content(table, spark):
    return {r.id: (r.parent, r.value, r.created_at, r.updated_at) for r in table.read(spark).collect()}


def test_a_small_batch_rewrites_only_the_parts_that_it_touches(spark, tmp_path):
    table = VersionedTable(str(tmp_path), ("id",), parts=16)
    table.write(rows(spark, range(300)))
    before = files(table, spark)
    small = batch(spark, [3, 1000])
    assert table.change(small, lambda stored: loads.upsert(stored, small, ["id"], now())) == {"inserted": 1, "updated": 1, "deleted": 0}
    after = files(table, spark)
    assert len(before) >= 16 and 1 <= len(before - after) <= 2 and len(after - before) <= 2
    found = content(table, spark)
    assert len(found) == 301 and found["k3"] == (0, "new", OLD, NEW) and found["k1000"] == (0, "new", NEW, NEW)
    assert found["k4"] == (0, "old", OLD, OLD)
    # The same batch again inserts nothing and leaves the same table.
    assert table.change(small, lambda stored: loads.upsert(stored, small, ["id"], now())) == {"inserted": 0, "updated": 2, "deleted": 0}
    assert content(table, spark) == found


def test_a_replayed_micro_batch_starts_from_the_version_before_it(spark, tmp_path):
    table = VersionedTable(str(tmp_path), ("id",), parts=4)
    table.write(rows(spark, range(10)))
    for number, ids in ((0, [1, 20]), (1, [2, 30]), (1, [3, 40]), (1, [3, 40])):
        one = batch(spark, ids)
        counts = table.change(one, lambda stored: loads.upsert(stored, one, ["id"], now()), number)
        assert counts == {"inserted": 1, "updated": 1, "deleted": 0}
    found = content(table, spark)
    assert {k for k, v in found.items() if v[1] == "new"} == {"k1", "k20", "k3", "k40"} and len(found) == 12


def test_children_are_replaced_by_parent(spark, tmp_path):
    table = VersionedTable(str(tmp_path), ("parent",), parts=4)
    stored = rows(spark, range(0, 5), 1).union(rows(spark, range(5, 9), 2)).union(rows(spark, [9], 3))
    table.write(stored)

    def sync(records, parents):
        chosen = spark.createDataFrame([(p,) for p in parents], "parent int")
        return table.change(chosen, lambda s: loads.sync_children(s, records, chosen, "parent", ["id"], now()))

    # Record k50 belongs to a parent that is not synchronized.
    records = batch(spark, [0, 1, 20], 1).union(batch(spark, [50], 2))
    assert sync(records, [1]) == {"inserted": 1, "updated": 2, "deleted": 3}
    assert set(content(table, spark)) == {"k0", "k1", "k20", "k5", "k6", "k7", "k8", "k9"}
    assert sync(records, []) == {"inserted": 0, "updated": 0, "deleted": 0}
    assert sync(records.limit(0), [1, 2]) == {"inserted": 0, "updated": 0, "deleted": 7}
    assert set(content(table, spark)) == {"k9"}
    assert sync(records.limit(0), [3]) == {"inserted": 0, "updated": 0, "deleted": 1}
    assert content(table, spark) == {}


def test_appending_leaves_files_alone_until_there_are_many(spark, tmp_path):
    table = VersionedTable(str(tmp_path), ("id",), parts=1)
    for k in range(APPENDS):
        table.append(rows(spark, [k]), k)
    table.append(rows(spark, [99]), APPENDS - 1)  # a replay of the last one
    before = files(table, spark)
    assert len(before) == APPENDS and len(content(table, spark)) == APPENDS
    table.append(rows(spark, [100]), APPENDS)
    assert len(files(table, spark)) < 5
    assert set(content(table, spark)) == {f"k{k}" for k in (*range(APPENDS - 1), 99, 100)}


def test_whole_slices_are_replaced_and_others_left(spark, tmp_path):
    table = VersionedTable(str(tmp_path), ("parent", "value"), parts=None)
    table.write(rows(spark, range(4), 1).union(rows(spark, range(4, 6), 2)))
    before = files(table, spark)
    fresh = rows(spark, [7], 2)
    table.change(fresh, lambda _: fresh)
    assert set(content(table, spark)) == {"k0", "k1", "k2", "k3", "k7"}
    kept = files(table, spark) & before
    assert kept and len(before - kept) >= 1


def test_the_latest_record_of_a_key_stands_for_all(spark):
    records = spark.createDataFrame([("a", 1, 0), ("a", None, 1), ("b", 3, 0)], "id string, value int, place int")
    assert {tuple(r) for r in loads.latest_per_key(records, ["id"], "place").collect()} == {("a", None, 2), ("b", 3, 1)}
