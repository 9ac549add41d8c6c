"""Readers: CSV inference and strings, JSON corrupt records, pandas frames, side files, audits."""

import os

import pandas as pd
import pytest
from lakehold.sources import readers

# Made-up cities for the test: a quoted comma, a missing population and name, non-ASCII text.
CITIES_CSV = (
    "city_id,city,country,population,latitude,is_capital,postal_code\n"
    '1,Alder,AA,120000,47.5,true,00701\n'
    '2,"Birch, East",AA,,46.25,false,00702\n'
    "3,Cédar,BB,98000,-12.0,false,10400\n"
    "4,,BB,500,0.0,false,10401\n"
)


@pytest.fixture
def cities_csv(tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text(CITIES_CSV, encoding="utf-8")
    return str(path)


def test_inferred_types_and_nulls(spark, cities_csv):
    df = readers.read_csv(spark, cities_csv)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "string", "string", "int", "double", "boolean", "int"]
    rows = {r["city_id"]: r for r in df.collect()}
    assert rows[1]["postal_code"] == 701 and rows[2]["population"] is None
    assert rows[2]["city"] == "Birch, East" and rows[4]["city"] is None and rows[3]["city"] == "Cédar"


def test_strings_keep_leading_zeros(spark, cities_csv):
    df = readers.read_csv_strings(spark, cities_csv)
    assert {f.dataType.simpleString() for f in df.schema.fields} == {"string"}
    assert sorted(r["postal_code"] for r in df.collect())[0] == "00701"


def test_json_lines_keep_corrupt_records(spark, tmp_path):
    path = tmp_path / "orders.jsonl"
    path.write_text('{"order_id":1,"customer":{"id":7,"name":"A"},"items":[{"sku":"x","qty":2}],"total":9.5}\n'
                    '{"order_id":2,"items":[],"total":0}\n{"order_id":3,\n', encoding="utf-8")
    df = readers.read_json_lines(spark, str(path))
    assert "_corrupt_record" in df.columns
    rows = sorted(df.collect(), key=lambda r: (r["order_id"] is None, r["order_id"]))
    assert rows[1]["customer"] is None and rows[1]["items"] == []
    assert rows[2]["_corrupt_record"] == '{"order_id":3,'


# Made-up lines: what follows or surrounds an object decides whether the line is one.
GOOD_LINES = ['{"order_id":1}', ' {"order_id":1}\t', '{"order_id":1}\r', '{"a":{"b":[1,{}]},"order_id":1}', "{}"]
BAD_LINES = [
    '{"order_id":1}{"order_id":2}', '{"order_id":1} }', "{'order_id':1}", '{"order_id":1,"total":1.0} trailing', "[1]", "1", "null",
    '{"order_id":1},{"order_id":2}', '{"order_id":1},"x":{"y":2}', '{"order_id":1', '{"order_id":}', '"{}"', '{"order_id":1}]', "x",
]


def test_a_large_csv_without_line_breaks_in_fields_is_split(spark, tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text("city_id,city\n" + "".join(f"{i},city {i}\n" for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert readers.read_csv_strings(spark, str(path)).rdd.getNumPartitions() > 2
        assert readers.read_csv_strings(spark, str(path), multi_line=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_side_files_with_the_same_name_do_not_clash(spark, tmp_path, cities_csv):
    other = tmp_path / "other" / "cities.csv"
    other.parent.mkdir()
    other.write_text("a,b\n1,2\n", encoding="utf-8")
    assert readers.read_side_file(spark, str(other)).count() == 1
    assert readers.read_side_file(spark, cities_csv).count() == 4
    assert spark.range(3).count() == 3
