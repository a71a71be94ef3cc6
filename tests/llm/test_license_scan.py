"""License notices against exact edit distances, on texts made up here."""

import random
import re

import numpy as np

from procura.llm.license_scan import LICENSE_NOTICES, Notice, NoticeScanner, find_notices, license_summary

SCHEMA = "doc_id long, text string"


def least_edits(notice: str, text: str) -> int:
    """Fewest edits that turn the notice into any part of the text."""
    row = np.zeros(len(text) + 1, int)
    for i, a in enumerate(notice, 1):
        new = np.empty_like(row)
        new[0] = i
        for j, b in enumerate(text, 1):
            new[j] = min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b))
        row = new
    return int(row.min())


def test_summary_of_names_and_notices(spark):
    texts = {
        1: "Released under the MIT License.\nMIT license, mit-license; permit license",
        2: "Licensd under the Apache Licence, Version 2.0!",
        3: "This work is licensed under CC BY-NC 4.0.",
        4: "GNU General\nPublic License № 3",
        5: "A tree license.",
        6: None,
        7: "",
        8: "MIT license " * 5_000,
    }
    docs = spark.createDataFrame([*texts.items(), (5, texts[5])], SCHEMA).selectExpr("*", "1 AS matches", "2 AS _found", "3 AS n_words")
    rows = {r["doc_id"]: r for r in license_summary(find_notices(docs)).collect()}
    digest = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for i, r in rows.items()}
    assert digest == {
        1: (11, 3, 3, 7, "mit", "mit"),
        2: (8, 0, None, None, "", "apache"),
        3: (10, 0, None, None, "", "cc-by-nc"),
        4: (6, 1, 1, 1, "gpl", "gpl"),
        5: (3, 0, None, None, "", ""),
        6: (0, 0, None, None, "", ""),
        7: (0, 0, None, None, "", ""),
        8: (10_000, 5_000, 0, 9_998, "mit", "mit"),
    }
    assert rows[1]["score"] == 1 and 0.9 < rows[2]["score"] < 1 and rows[5]["score"] == 0
    assert find_notices(docs.limit(0)).count() == 0
    spans = {r["doc_id"]: r["matches"] for r in find_notices(docs).collect()}
    assert texts[2][spans[2][0]["start"] : spans[2][0]["end"]] == "Licensd under the Apache Licence, Version 2.0"
    assert spans[2][0]["edits"] == 2


def test_every_notice_within_its_edits_is_found():
    rng = random.Random(5)
    chosen = [n for n in LICENSE_NOTICES if len(n.words) < 60]
    for round_ in range(150):
        notice = rng.choice(chosen)
        letters = list(notice.words)
        for _ in range(rng.randint(0, notice.edits + 2)):
            at = rng.randrange(1, len(letters) - 1)
            letters[at : at + rng.choice([0, 1, 1])] = rng.choice(["", "q", "e"])
        around = [" ".join(rng.choice(["under", "the", "license", "tree", "of"]) for _ in range(rng.randint(0, 12))) for _ in range(2)]
        text = f"{around[0]} {''.join(letters)} {around[1]}"
        _, found = NoticeScanner((Notice("x", notice.words, notice.edits),)).scan(text)
        least = least_edits(f" {notice.words} ", re.sub(" +", " ", f" {text} "))
        assert bool(found) == (least <= notice.edits), (round_, text)
        if found:
            assert min(m["edits"] for m in found) == least
