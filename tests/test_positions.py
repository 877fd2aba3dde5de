"""Positions and running totals against a plain sort."""

import random

from pyspark.sql import functions as F

from bazaar.operators.positions import with_positions
from helpers import rows


def test_positions_equal_a_plain_sort(spark):
    pick = random.Random(5)
    data = [(i, pick.choice(["a", "a", "a", "b", None]), pick.choice([None, *range(30)])) for i in range(700)]
    df = spark.createDataFrame(data, "id long, g string, x long").repartition(7)
    got = with_positions(df, [F.desc_nulls_last("x"), F.asc("id")], ["g"], {"reached": "x"})
    want = []
    for group in ("a", "b", None):
        reached = None
        own = sorted((row for row in data if row[1] == group), key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
        for position, row in enumerate(own, 1):
            reached = reached if row[2] is None else (reached or 0) + row[2]
            want.append((*row, position, reached))
    assert rows(got) == sorted(want, key=repr)


def test_positions_of_a_whole_table_place_nulls_as_asked(spark):
    df = spark.createDataFrame([(3,), (None,), (1,)], "x int")
    assert rows(with_positions(df, [F.asc_nulls_first("x")])) == [(1, 2), (3, 3), (None, 1)]
    assert rows(with_positions(df, [F.desc_nulls_last("x")])) == [(1, 2), (3, 1), (None, 3)]
    assert with_positions(df.limit(0), [F.asc("x")]).count() == 0
