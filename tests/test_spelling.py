"""Nearest product names against comparing every pair, on misspelt names made up here."""

import random

from procura.operators.spelling import close_names, nearest_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng, name, edits):
    letters = list(name)
    for _ in range(edits):
        at = rng.randint(0, len(letters))
        letters[at : at + rng.choice([0, 1, 1])] = rng.choice(["", "я", "🙂"])
    return "".join(letters)


def test_close_names_equal_comparing_every_pair(spark):
    rng = random.Random(2)
    names = ["", "a", "ab", "abc", "abcd", *("".join(rng.choice("абв ") for _ in range(rng.randint(1, 12))) for _ in range(150)), "бумага офисная а4", "бумага офисная а3"]
    texts = [misspelt(rng, rng.choice(names), rng.randint(0, 4)) for _ in range(250)]
    found = close_names(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), spark.createDataFrame([(n,) for n in [*names, None]], "name string"))
    assert {tuple(r) for r in found.collect()} == {(t, n, d) for t in texts for n in names if (d := distance(t, n)) <= 2}


def test_ties_fall_to_the_most_used_name(spark):
    names = spark.createDataFrame([("Стол А", 2), ("стол  а", 5), ("Стол Б", 5), (None, 99)], "name string, weight long")
    texts = spark.createDataFrame([("стол в",), (" СТОЛ а ",), ("кресло",), (None,)], "text string")
    rows = {tuple(r) for r in nearest_names(texts, names).collect()}
    assert rows == {("стол в", "Стол Б", 1, 3), (" СТОЛ а ", "стол  а", 0, 2)}


def test_parts_of_texts_are_never_broadcast(spark, capsys):
    """Tables that look small hold many parts, which must not pass through Spark's driver."""
    texts = spark.range(50).selectExpr("concat('стол ', id) AS text")
    names = spark.range(50).selectExpr("concat('стул ', id) AS name")
    close_names(texts, names).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
