"""CSV sources whose files differ, and rows that do not fit their header (all made up for the tests)."""

from pyspark.sql import types as T

from cartwheel.sources import csv
from cartwheel.sources.csv import accepted, conversion_failures, read_csv, read_csv_records, read_csv_text, refused_fields

SCHEMA = T.StructType().add("id", T.LongType()).add("price", T.DecimalType(10, 2)).add("name", T.StringType())


def source(tmp_path, *files):
    for i, text in enumerate(files):
        (tmp_path / f"part-{i}.csv").write_text(text)
    return str(tmp_path)


def test_every_file_is_bound_by_its_own_header(spark, tmp_path):
    path = source(tmp_path, "id,price,name\n1,2.50,\"a\nb\"\n", "name,id,price\nc,2,3.25\n")
    assert sorted((r["id"], str(r["price"]), r["name"]) for r in read_csv(spark, path, SCHEMA).collect()) == \
        [(1, "2.50", "a\nb"), (2, "3.25", "c")]


def test_ragged_rows_and_inexact_money_do_not_convert(spark, tmp_path):
    path = source(tmp_path, "id,price,name\n1,7.005,a\n2,1.00\n3,1.00,b,extra\n4,1.000,c\n")
    failures = conversion_failures(read_csv_text(spark, path, SCHEMA), SCHEMA).first()
    assert (failures["id"], failures["price"]) == (2, 3)


def test_refused_fields_are_listed_with_their_place(spark, tmp_path):
    path = source(tmp_path, 'id,price,name\n1,2.50,"a\n""b"""\n2,two,c\nx,y,d\n4,,\n5,1.00\n6,1.5,"",7\n', "name,id,price\nc,7,3.001\nd,8,3.00\n")
    read_csv_records(spark, path, SCHEMA).write.parquet(str(tmp_path / "records"))
    records = spark.read.parquet(str(tmp_path / "records"))
    refused = [(r["file"][-5], r["record"], r["record_key"], r["column_name"], r["field_text"]) for r in refused_fields(records, SCHEMA).collect()]
    assert sorted(refused, key=str) == [("0", 2, "2", "price", "two"), ("0", 3, "x", "id", "x"), ("0", 3, "x", "price", "y"), ("0", 5, "5", None, None),
                                        ("0", 6, "6", None, None), ("1", 1, "7", "price", "3.001")]
    kept = sorted((r["id"], str(r["price"]), r["name"]) for r in accepted(records, SCHEMA).collect())
    assert kept == [(1, "2.50", 'a\n"b"'), (4, "None", None), (8, "3.00", "d")]


def test_places_count_on_over_the_parts_of_a_split_file(spark, tmp_path):
    rows = "".join(f"{i if i % 50 else 'bad'},1.00,{'n' * 100}\n" for i in range(1, 2001))
    path, limit = source(tmp_path, "id,price,name\n" + rows), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read_csv_records(spark, path, SCHEMA, multi_line=False).write.parquet(str(tmp_path / "records"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    records = spark.read.parquet(str(tmp_path / "records"))
    assert records.select("_block").distinct().count() > 5
    assert sorted(r["record"] for r in refused_fields(records, SCHEMA).collect()) == list(range(50, 2001, 50))


def test_headers_are_found_without_sorting_the_text(spark, tmp_path):
    for name, lines in {"a": "id,name\n1,x\n2,y\n", "b": "name,id\nA,3\n"}.items():
        (tmp_path / f"{name}.csv").write_text(lines)
    found = csv._first_lines(spark, str(tmp_path))
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.file[-5:]: r.header for r in found.collect()} == {"a.csv": "id,name", "b.csv": "name,id"}
