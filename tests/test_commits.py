"""Publishing and committing tables: readers get whole versions, and stopped jobs leave the last one."""

import os
from collections import Counter

import pytest

from transitstar.plans.commits import  operator_dimension_commits
from transitstar.sources.lake import Lake


def numbers(df):
    return sorted(r.n for r in df.select("n").collect())


def test_readers_during_a_publish_get_the_old_rows(spark):
    lake = Lake.fresh(spark)
    name = lake.name("gold", "numbers")
    lake.publish(spark.range(3).toDF("n"), name)
    reading = spark.table(name)
    lake.publish(spark.table(name).selectExpr("n + 10 n"), name)
    assert numbers(reading) == [0, 1, 2] and numbers(spark.table(name)) == [10, 11, 12]
    with pytest.raises(Exception):
        lake.publish(spark.table(name).selectExpr("if(n = 12, raise_error('stopped'), n) n"), name)
    assert numbers(spark.table(name)) == [10, 11, 12]
    lake.publish(spark.range(2).selectExpr("id n", "'x' letter"), name)
    assert spark.table(name).columns == ["n", "letter"]
    lake.publish(spark.table(name), name, partition_by=["letter"])
    lake.publish(spark.table(name).selectExpr("n + 1 n", "'y' letter"), name, partition_by=["letter"])
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "y"), (2, "y")]


def dimension(df):
    return Counter(tuple(r) for r in df.select("sk_empresa", "codigo_empresa", "nome_empresa", "_data_processamento").collect())
