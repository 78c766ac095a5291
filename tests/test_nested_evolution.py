"""Loads that bring or lack fields inside structs, arrays and maps."""

import pytest

from lakeworks.operators import tables
from lakeworks.session import run_namespace

OLD = "id int, who struct<name: string>, items array<struct<k: int>>, notes map<string, struct<a: int>>, day string"


def table_of(spark, rows, partition_by=()):
    name = f"{run_namespace(spark, 'nested')}.t"
    tables.append_table(spark.createDataFrame(rows, OLD), name, partition_by)
    return name


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_new_fields_at_every_depth(spark, partition_by):
    name = table_of(spark, [(1, ("Ann",), [(1,), None], {"x": (1,)}, "d"), (2, None, None, None, "d"), (3, (None,), [], {}, "d")], partition_by)
    later = spark.createDataFrame(
        [([(5, 9)], (("EU", 7), "Bob"), 4, {"y": (2, "t")}, True, "e")],
        "items array<struct<v: int, K: int>>, who struct<home: struct<region: string, zip: int>, name: string>, id int, "
        "notes map<string, struct<a: int, b: string>>, extra boolean, day string")
    assert sorted(tables.evolve_append(later, name)) == ["extra", "items.v", "notes.b", "who.home"]
    tables.append_table(spark.createDataFrame([(5, ("Cy",), [(3,)], None, "d")], OLD), name)  # the old format still fits
    rows = {r.id: r.asDict(recursive=True) for r in spark.table(name).collect()}
    assert rows[1]["who"] == {"name": "Ann", "home": None} and rows[1]["items"] == [{"k": 1, "v": None}, None]
    assert rows[2]["who"] is None and rows[2]["items"] is None and rows[2]["notes"] is None
    assert rows[3]["who"] == {"name": None, "home": None} and rows[3]["items"] == [] and rows[3]["notes"] == {}
    assert rows[4]["who"] == {"name": "Bob", "home": {"region": "EU", "zip": 7}} and rows[4]["items"] == [{"k": 9, "v": 5}]
    assert rows[4]["notes"] == {"y": {"a": 2, "b": "t"}} and rows[4]["extra"] is True
    assert rows[5]["items"] == [{"k": 3, "v": None}] and rows[5]["extra"] is None
    assert {r.region for r in spark.table(name).select("who.home.region").collect()} == {None, "EU"}


def test_append_refuses_unknown_nested_fields(spark):
    name = table_of(spark, [(1, ("Ann",), None, None, "d")])
    with pytest.raises(ValueError, match="who.age"):
        tables.append_table(spark.sql("SELECT 2 AS id, named_struct('name', 'B', 'age', 3) AS who"), name)
    tables.append_table(spark.sql("SELECT 2L AS id, NULL AS who"), name)  # another integer type is converted
    assert spark.table(name).where("id = 2 AND who IS NULL").count() == 1
    assert tables.evolve_append(spark.sql("SELECT 3 AS id"), name) == []
