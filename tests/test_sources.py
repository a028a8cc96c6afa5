"""Sources and sinks: CSV, JDBC, landed response files, table writes, generated users."""

from __future__ import annotations

import datetime as _dt
import json
import os
import re
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from wareflow.operators import upsert as upserts
from wareflow.plans.restaurant_schema import SCHEMAS
from wareflow.sources import files, generate, jdbc, payloads, tables


def _dir(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_csv_round_trip_with_declared_schema(spark, scratch, tiny):
    shifts = spark.read.parquet(os.path.join(tiny, "shifts.parquet"))
    path = _dir(scratch, "csv")
    files.write_csv(shifts, path)
    back = files.read_csv(spark, path, SCHEMAS["shifts"])
    assert sorted(back.collect()) == sorted(shifts.collect())


def test_csv_fail_fast_on_bad_row(spark, scratch):
    path = _dir(scratch, "badcsv")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("shift_id,day_of_week,start_time,end_time\ns1,Monday,3600,7200\ns2,Monday,noon,7200\n")
    with pytest.raises(Exception):
        files.read_csv(spark, path, SCHEMAS["shifts"]).collect()


def test_csv_keeps_every_text_time_and_decimal(spark, scratch):
    """Texts made up to break a CSV file."""
    texts = [None, "", " ", " a ", "a,b", 'q"q', '"', '""', "\\", 'a\\"b', "l1\nl2", "l1\r\nl2", "r\rr", "\n", "É中😀", "null", "\\N", "#x", "0012"]
    at = _dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(k, text, text, at if k % 2 else None, Decimal("-1.50") if k % 3 else None, k % 2 == 0) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:3], "id long, a string, b string, at timestamp_ntz, price decimal(10,2), flag boolean")
    path = _dir(scratch, "csv")
    files.write_csv(df, path)
    assert sorted(files.read_csv(spark, path, df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_of_a_large_table_comes_in_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 10)
    path = _dir(scratch, "csv")
    df = spark.range(35).coalesce(1)
    files.write_csv(df, path)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 4
    assert sorted(files.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


@pytest.mark.parametrize("line", ["1,1.234", "1,x", "x,1.00", "1", "1,2,3", "1.5,1", "1,123456789.00"])
def test_csv_values_that_do_not_fit_fail_the_read(spark, scratch, line):
    path = _dir(scratch, "badcsv")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write(f"id,price\n1,2.50\n{line}\n")
    schema = spark.createDataFrame([], "id int, price decimal(10,2)").schema
    with pytest.raises(Exception):
        files.read_csv(spark, path, schema).collect()


def test_jdbc_round_trip_embedded_derby(spark):
    url = f"jdbc:derby:memory:wareflow{uuid.uuid4().hex[:8]};create=true"
    staff = spark.createDataFrame(
        [(i, f"name{i}", Decimal("15.25")) for i in range(1, 21)], "uid int, name string, rate decimal(5,2)"
    )
    jdbc.write_jdbc(staff, url, "APP_USERS", driver="org.apache.derby.jdbc.EmbeddedDriver")
    jdbc.write_jdbc(staff.limit(5), url, "APP_USERS", driver="org.apache.derby.jdbc.EmbeddedDriver")
    back = jdbc.read_jdbc(spark, url, "APP_USERS", "UID", 1, 21, 4, driver="org.apache.derby.jdbc.EmbeddedDriver")
    assert back.count() == 25
    assert back.rdd.getNumPartitions() == 4
    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, url, "APP_USERS", "UID")


def test_read_payload_files(spark, scratch):
    path = _dir(scratch, "landed")
    os.makedirs(path)
    # Made-up responses for the test.
    with open(os.path.join(path, "a.json"), "w") as fh:
        json.dump([{"id": "x", "name": "Ünïcode"}, {"id": "y"}], fh, ensure_ascii=False)
    rows = sorted(payloads.read_payloads(spark, path).collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == [0, 1]
    assert json.loads(rows[0]["raw"]) == {"id": "x", "name": "Ünïcode"}
    with open(os.path.join(path, "b.json"), "w") as fh:
        fh.write('{"status": 503}')
    with pytest.raises(ValueError):
        payloads.read_payloads(spark, path)


def test_generated_users_are_deterministic(spark):
    users = generate.generate_users(spark, 100, seed=7, partitions=1).orderBy("uid").collect()
    again = generate.generate_users(spark, 100, seed=7, partitions=8).orderBy("uid").collect()
    assert users == again
    assert [u["uid"] for u in users] == list(range(1, 101))
    for u in users:
        assert re.fullmatch(rf"[a-z]_{u['uid']}_[a-z]{{5}}", u["login"])
        assert re.fullmatch(r"[A-Z][a-z]{5}", u["name"])
    other = generate.generate_users(spark, 100, seed=8).orderBy("uid").collect()
    assert users != other


def test_append_repeats_and_materialize_replaces(spark, scratch):
    path = os.path.join(_dir(scratch, "tbl"), "t.parquet")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    tables.ensure_table(spark, path, df.schema)
    tables.append(df, path)
    tables.append(df, path)
    assert spark.read.parquet(path).count() == 2
    tables.materialize(df, path)
    assert spark.read.parquet(path).count() == 1


def test_upsert_overwrites_nulls_and_keeps_other_partitions(spark, scratch):
    schema = "k string, d date, price int, cap int, inserted_at string"
    path = os.path.join(_dir(scratch, "ups"), "t.parquet")
    stored = spark.createDataFrame(
        [("c", _dt.date(2024, 1, 1), 1, 5, "first"), ("z", _dt.date(2024, 1, 2), 9, 9, "other")], schema
    )
    tables.materialize(stored, path, partition_by=["d"])
    updates = spark.createDataFrame(
        [("c", _dt.date(2024, 1, 1), 2, 5, "late", 1), ("c", _dt.date(2024, 1, 1), 3, None, "late", 2),
         ("n", _dt.date(2024, 1, 1), 4, 4, "new", 1)],
        schema + ", seq int",
    )
    upserts.upsert_table(spark, path, stored.schema, updates, ["k", "d"], ["price", "cap"], "d", order_by=["seq"])
    got = {r["k"]: r for r in spark.read.parquet(path).collect()}
    assert (got["c"]["price"], got["c"]["cap"], got["c"]["inserted_at"]) == (3, None, "first")
    assert (got["n"]["price"], got["n"]["inserted_at"]) == (4, "new")
    assert (got["z"]["price"], got["z"]["inserted_at"]) == (9, "other")


def test_upsert_rewrites_only_partitions_that_change(spark, scratch):
    schema = "k string, d date, price int, seen int"
    path = os.path.join(_dir(scratch, "unchanged"), "t.parquet")
    days = [_dt.date(2024, 1, day) for day in (1, 2, 3)]
    stored = spark.createDataFrame([("a", days[0], 1, 5), ("a", days[1], None, 5), ("a", days[2], 1, 5)], schema)
    tables.materialize(stored, path, partition_by=["d"])

    def files():
        return {day: sorted(os.listdir(f"{path}/d={day}")) for day in days}

    before = files()
    older = spark.createDataFrame([("a", days[2], 7, 4)], schema)
    upserts.upsert_table(spark, path, stored.schema, stored.union(older).where("price is null or seen = 4"), ["k", "d"], ["price"], "d", version=["seen"])
    assert files() == before
    corrected = spark.createDataFrame([("a", days[0], 1, 5), ("a", days[1], 2, 5), ("b", days[2], 3, 1)], schema)
    upserts.upsert_table(spark, path, stored.schema, corrected, ["k", "d"], ["price"], "d", version=["seen"])
    assert [day for day in days if files()[day] != before[day]] == days[1:]
    got = {(r.k, r.d, r.price) for r in spark.read.schema(schema).parquet(path).collect()}
    assert got == {("a", days[0], 1), ("a", days[1], 2), ("a", days[2], 1), ("b", days[2], 3)}


def test_a_body_is_json_only_as_one_whole_value(spark):
    whole = ["[1]", " [1, 2] ", "{}", "7", '"a]"', "null", '[{"a": 1, "a": 2}]']
    broken = [None, "", " ", "[1", "[1] 2", "1, 2", "1] x", "1, 2] x", "{} {}", '"a', "[1],", ",[1]"]
    rows = [(body, body in whole) for body in whole + broken]
    parsed = payloads.with_elements(spark.createDataFrame(rows, "body string, whole boolean"))
    found = {r.body: r.found for r in parsed.select("body", F.col(payloads.DOC).isNotNull().alias("found")).collect()}
    assert found == dict(rows)


def test_upsert_refuses_null_keys_before_writing(spark, scratch):
    schema = "k string, d date, price int"
    path = os.path.join(_dir(scratch, "nullkey"), "t.parquet")
    stored = spark.createDataFrame([("c", _dt.date(2024, 1, 1), 1)], schema)
    tables.materialize(stored, path, partition_by=["d"])
    bad = spark.createDataFrame([("c", _dt.date(2024, 1, 1), 2), (None, _dt.date(2024, 1, 1), 3)], schema)
    with pytest.raises(ValueError):
        upserts.upsert_table(spark, path, stored.schema, bad, ["k", "d"], ["price"], "d")
    assert [r["price"] for r in spark.read.parquet(path).collect()] == [1]


def test_run_folders_live_under_the_session_checkpoint_setting(spark):
    from wareflow import session

    root = session.checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert first.startswith(root + "/wareflow/job/") and first != second


def test_merge_keeps_rows_with_a_higher_version(spark):
    schema = "k string, v int, seen int"
    stored = spark.createDataFrame([("newer", 1, 5), ("older", 1, 2), ("unknown", 1, None)], schema)
    updates = spark.createDataFrame([("newer", 2, 3), ("older", 2, 3), ("unknown", 2, 3), ("added", 2, None)], schema)
    got = {tuple(r) for r in upserts.merge(stored, updates, ["k"], ["v"], version=["seen"]).collect()}
    assert got == {("newer", 1, 5), ("older", 2, 3), ("unknown", 2, 3), ("added", 2, None)}
