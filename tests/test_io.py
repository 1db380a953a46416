import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillwise.schemas import BASKETS, PRODUCTS, PURCHASES
from tillwise.sinks import files as K
from tillwise.sources import files as S


def test_csv_folder_round_trip_with_awkward_text(spark, workdir):
    # Made-up purchase lines for the test.
    rows = [("b1", "p1", 1, 1.5, 'say "hi", ok'), ("b2", " p2", None, None, "line\nbreak"), ("b3", "p3", 2, 0.0, "")]
    df = spark.createDataFrame(rows, PURCHASES)
    path = os.path.join(workdir, "purchases")
    assert K.sink_csv(df, path).first().row_count == 3
    back = S.scan_csv_typed(spark, path, PURCHASES)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_tsv_splits_on_tabs_only(spark, workdir):
    path = os.path.join(workdir, "lines.tsv")
    with open(path, "w") as f:
        f.write("btt\tpt\t3\t1.5\ttext, with t\n")
    row = S.scan_tsv(spark, path, PURCHASES).first()
    assert tuple(row) == ("btt", "pt", 3, 1.5, "text, with t")


def test_scan_auto_by_last_component_and_explicit_format(spark, workdir):
    df = spark.createDataFrame([("1", "n", None, None, "t", "b", 0.5)], PRODUCTS)
    folder = os.path.join(workdir, "x.csv", "p.parquet")
    df.write.parquet(folder)
    assert S.format_of(folder) == "parquet"
    assert S.format_of("/a/b.json.gz") == "json"
    assert S.scan_auto(spark, folder, PRODUCTS).collect() == df.collect()
    plain = os.path.join(workdir, "data")
    df.write.json(plain)
    assert S.scan_auto(spark, plain, PRODUCTS, format="json").collect() == df.collect()


def test_conform_casts_drops_and_names_missing(spark):
    df = spark.createDataFrame([("7", "2020-01-02", "x", "cash", "3", "1.5", "extra")],
                               "charge string, time string, clientId string, paymentMethod string, "
                               "posId string, id string, note string")
    row = S.conform(df, BASKETS).first()
    assert row.id == "1.5" and row.clientId is None and row.charge == 7.0 and str(row.time) == "2020-01-02"
    with pytest.raises(ValueError, match="posId"):
        S.conform(df.drop("posId"), BASKETS)


def test_single_csv_file_keeps_commas_quotes_and_empty_text(spark, workdir):
    rows = [("1", "Card, debit", ""), ("2", None, 'a "b"')]
    df = spark.createDataFrame(rows, "ID string, NAME string, TYPE string")
    path = os.path.join(workdir, "modes.csv")
    assert K.write_single_csv(df, path) == 2
    assert os.path.isfile(path)
    with open(path) as f:
        assert f.readline().strip() == "ID,NAME,TYPE"
    back = K.read_csv_file(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_sorted_csv_lines_follow_the_order(spark, workdir):
    df = spark.range(0, 3000, 1, 6).select(((F.col("id") * 7919) % 3000).alias("clientId"),
                                          (F.col("id") % 4).cast("int").alias("segment"))
    path = os.path.join(workdir, "assignments")
    K.write_sorted_csv(df, path, ["segment", "clientId"])
    lines = K.read_lines_in_order(spark, path).orderBy("line").collect()
    keys = [tuple(int(x) for x in r.text.split(",")[::-1]) for r in lines]
    assert [r.line for r in lines] == list(range(3000)) and keys == sorted(keys)


def test_sorted_single_extract_is_in_order(spark, workdir):
    df = spark.range(0, 2000, 1, 5).select(((F.col("id") * 7919) % 2000).cast("string").alias("ID"))
    path = os.path.join(workdir, "ids.csv")
    assert K.write_single_csv(df, path, order_by=[F.col("ID").cast("int").desc()]) == 2000
    with open(path) as f:
        values = [int(x) for x in f.read().split()[1:]]
    assert values == sorted(values, reverse=True)


def test_single_file_rewrite_replaces_the_old_file(spark, workdir):
    path = os.path.join(workdir, "again.csv")
    K.write_single_csv(spark.range(5).selectExpr("CAST(id AS STRING) AS ID"), path)
    K.write_single_csv(spark.range(3).selectExpr("CAST(id AS STRING) AS ID"), path)
    with open(path) as f:
        assert f.read().split() == ["ID", "0", "1", "2"]
    assert [n for n in os.listdir(workdir) if "staging" in n] == []


def test_inferred_csv_keeps_doubled_quotes(spark, workdir):
    with open(f"{workdir}/q.csv", "w") as file:
        file.write('id,name\n1,"say ""hi"", ok"\n')
    from tillwise.sources.files import scan_csv_inferred

    assert [tuple(r) for r in scan_csv_inferred(spark, f"{workdir}/q.csv").collect()] == [(1, 'say "hi", ok')]


def test_json_values_of_the_wrong_kind_are_null(spark, workdir):
    path = os.path.join(workdir, "baskets.json")
    lines = [
        '{"id": "1", "time": "2024-02-29", "clientId": 7, "paymentMethod": " caf\u00e9 ", "posId": 1, "charge": 2}',
        '{"id": 12, "time": 5, "clientId": "7", "paymentMethod": ["cash"], "posId": 1.5, "charge": "2", "more": 1}',
        '{"id": "3", "time": null, "paymentMethod": ""}',
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    got = [tuple(r) for r in S.scan_json(spark, path, BASKETS).collect()]
    assert got == [
        ("1", dt.date(2024, 2, 29), 7, " caf\u00e9 ", 1, 2.0), (None,) * 6, ("3", None, None, "", None, None),
    ]


def test_single_file_is_written_by_several_tasks_in_order(spark, workdir, monkeypatch):
    writers, write = [], K.write_csv
    monkeypatch.setattr(K, "write_csv", lambda df, *rest, **named: (
        writers.append(df.rdd.getNumPartitions()), write(df, *rest, **named))[1])
    path = os.path.join(workdir, "many.csv")
    with open(os.path.join(workdir, ".many.csv.crc"), "w") as f:
        f.write("checksum of an earlier file")
    df = spark.range(0, 40, 1, 4).selectExpr("CAST(id AS STRING) AS ID", "IF(id % 2 = 0, 'a,b', NULL) AS `TEXT,1`")
    assert K.write_single_csv(df.where("ID < 10 OR ID >= 20"), path) == 30
    assert writers == [4]
    with open(path) as f:
        lines = f.read().split("\n")
    kept = [n for n in range(40) if n < 10 or n >= 20]
    assert lines == ['ID,"TEXT,1"', *(f'{n},"a,b"' if n % 2 == 0 else f"{n}," for n in kept), ""]
    assert K.read_csv_file(spark, path).count() == 30
    assert K.write_single_csv(df.where("ID < 0"), path) == 0
    with open(path) as f:
        assert f.read() == 'ID,"TEXT,1"\n'
