"""Chains of links, whole JSON objects and numbers in forms."""

import datetime as dt

from pyspark.sql import functions as F

from enrolspark.functions.ids import whole_number
from enrolspark.operators.components import connected_components
from enrolspark.operators.integrity import is_json_object, is_strict_json_object
from enrolspark.operators.repair import customer_duplicate_groups


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 500)] + [(1000, 1000 + i) for i in range(1, 50)]
    links += [(7, 7), (None, 3), (8, 9), (8, 9)]
    got = dict(map(tuple, connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 501)}, **{1000 + i: 1000 for i in range(50)}}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_customers_linked_in_a_long_chain_are_one_group(spark):
    # Made up: neighbours share a phone or an e-mail address in turns.
    rows = [(i, f"09{i // 2:08d}", f"c{(i + 1) // 2}@example.com") for i in range(500)]
    got = customer_duplicate_groups(spark.createDataFrame(rows, "id long, phone string, email string")).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(0, 500)} and len(got) == 500


def test_only_one_whole_json_object_counts(spark):
    bodies = {'{"a":1}': (True, True), ' {"a":[1,{"b":2}]} ': (True, True), '{"a":1} x': (False, False),
              '{"a":1}{"b":2}': (False, False), '{"a":1},{"b":2}': (False, False), '[1]': (False, False),
              '{"a":1,"a":2}': (True, False), '{"a":1': (False, False)}
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = {r.b: (r.x, r.y) for r in df.select("b", is_json_object(F.col("b")).alias("x"),
                                              is_strict_json_object(F.col("b")).alias("y")).collect()}
    assert got == bodies


def test_whole_numbers(spark):
    want = {"7": 7, " 7 ": 7, " 7": 7, "1e2": 100, "7.0": 7, "7d": None, "7f": None, "1.5": None, "": None,
            "abc": None, "-3": -3}
    df = spark.createDataFrame([(x,) for x in want], "x string")
    assert {r.x: r.n for r in df.select("x", whole_number(F.col("x")).alias("n")).collect()} == want
