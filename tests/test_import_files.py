"""Import of delimited files: whole, first rows, a query, single column, append and truncate."""

from collections import Counter

import pytest

from fleetpulse.sources.csv import export_csv, import_files

# Made-up values that are hard to keep through a text file.
VALUES = [("a,b", 'say "x"'), (" outer ", "two\nlines"), (None, ""), ("", None), ("\u00e9\u00a0", "cr\r\nlf"), ("a,b", 'say "x"'), ('"', "\\")]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("sep", [",", "\t", "|", ";", " "])
def test_values_survive(spark, folder, sep):
    export_csv(spark.createDataFrame(VALUES, "x string, y string").repartition(3), f"{folder}/in", sep=sep, header=False)
    got = import_files(spark, f"{folder}/in", f"{folder}/t", delimiter=sep)
    assert got.columns == ["column1", "column2"] and rows(got) == Counter(VALUES)


def write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w") as f:
        f.write(text)
    return path


def test_choices(spark, folder):
    a, b = write(folder, "a.csv", "k,v\n1,x\n2,y\n3,z\n"), write(folder, "b.csv", "k,v\n4,x\n5,y\n")
    table = f"{folder}/t"
    assert rows(import_files(spark, [a, b], table, first_row_columns=True, first=1)) == Counter([("1", "x"), ("4", "x")])
    query = "SELECT max(k) AS k, 'top' AS v FROM csv"
    added = import_files(spark, [a, b], table, first_row_columns=True, query=query)
    assert rows(added) == Counter([("1", "x"), ("4", "x"), ("3", "top"), ("5", "top")])
    assert rows(import_files(spark, b, table, first_row_columns=True, truncate=True)) == Counter([("4", "x"), ("5", "y")])
    lines = import_files(spark, [a, b], f"{folder}/lines", single_column=True)
    assert lines.columns == ["column1"] and rows(lines)[("k,v",)] == 2 and lines.count() == 7


def test_refusals(spark, folder):
    a, b = write(folder, "a.csv", "1,2\n"), write(folder, "b.csv", "1,2,3\n")
    with pytest.raises(ValueError):
        import_files(spark, a, f"{folder}/t", first=1, query="SELECT * FROM csv")
    for choice in ({}, {"first": 1}):
        with pytest.raises(Exception):
            import_files(spark, [a, b], f"{folder}/t", **choice)
    assert import_files(spark, [a, b], f"{folder}/lines", single_column=True).count() == 2
    assert rows(import_files(spark, a, f"{folder}/t")) == Counter([("1", "2")])
