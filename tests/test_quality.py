"""Source profiles and load verification on small rows, and the profile against exact counts."""

import re

import duckdb

from stowage.plans.quality import OPERATIONAL_TABLES, column_profile, compare_rows, source_column_profile


def test_profile_of_odd_columns(spark):
    rows = [("a", None, 1), ("a", None, 2), ("A", None, 2), ("", None, 2), ("  ", None, None), (None, None, 2)]
    got = {r.column_name: tuple(r)[1:] for r in column_profile(spark.createDataFrame(rows, "Text string, none string, n int")).collect()}
    assert got == {"Text": (6, 1, 2, 4, 2), "none": (6, 6, 0, 0, 0), "n": (6, 1, 0, 2, 4)}
    empty = column_profile(spark.createDataFrame([], "x string")).collect()
    assert [tuple(r) for r in empty] == [("x", 0, 0, 0, 0, 0)]


def test_profile_is_close_to_exact_counts(spark, sf):
    got = {(r.table_name, r.column_name): r for r in source_column_profile(spark, sf("sf0.01")).collect()}
    for table in OPERATIONAL_TABLES:
        path = f"{sf('sf0.01')}/{table}.parquet"
        for name in duckdb.sql(f"FROM '{path}' LIMIT 0").columns:
            n, nulls, values = duckdb.sql(f'SELECT count(*), count(*) - count("{name}"), count(DISTINCT "{name}") FROM \'{path}\'').fetchall()[0]
            top = duckdb.sql(f'SELECT max(n) FROM (SELECT count("{name}") AS n FROM \'{path}\' GROUP BY "{name}")').fetchall()[0][0]
            row = got.pop((table, name))
            assert (row.row_count, row.null_count) == (n, nulls)
            assert abs(row.distinct_values - values) <= (0.1 * values if values >= 100 else 0), (table, name)
            assert abs(row.top_rows - top) <= 0.01 * n, (table, name)
    assert not got


def test_rows_are_compared_whole_and_counted(spark):
    schema = "a string, b double"
    expected = spark.createDataFrame([("x", 1.0), ("x", 1.0), (None, None), ("y", 2.0)], schema)
    actual = spark.createDataFrame([("x", 1.0), (None, None), (None, None), ("y", 2.5)], schema)
    assert tuple(compare_rows(expected, actual).first()) == (4, 4, 2, 2)
    assert tuple(compare_rows(expected.limit(0), actual.limit(0)).first()) == (0, 0, 0, 0)


def test_odd_rows_are_compared_as_their_values(spark):
    schema = "a string, b string, c double"
    expected = spark.createDataFrame([(None, "x", 0.0), ("", "xy", float("nan")), ("x", "y", None)], schema)
    same = spark.createDataFrame([("x", "y", None), (None, "x", -0.0), ("", "xy", float("nan"))], schema)
    other = spark.createDataFrame([("x", None, 0.0), ("xy", "", float("nan")), ("x", "y", 0.0)], schema)
    assert tuple(compare_rows(expected, same).first()) == (3, 3, 0, 0)
    assert tuple(compare_rows(expected, other).first()) == (3, 3, 3, 3)


def test_comparing_rows_exchanges_no_texts(spark):
    rows = spark.createDataFrame([("x", "y")], "long_text string, other string")
    plan = compare_rows(rows, rows)._jdf.queryExecution().executedPlan()
    exchanged = re.findall(r"Exchange hashpartitioning\((.*)\)", plan.toString())
    assert exchanged and not any("long_text" in keys or "other" in keys for keys in exchanged)
