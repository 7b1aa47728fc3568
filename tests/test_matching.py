"""Parcels found by address, and fields proposed for labels, on rows made up for the tests."""

import random
from itertools import product

import pytest

from estatemill.operators.edit_join import edit_pairs
from estatemill.plans.parcels import match_parcels


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 3])
def test_edit_pairs_equal_a_comparison_of_all(spark, most):
    rnd = random.Random(most)
    texts = [{"".join(rnd.choices("abé", k=rnd.randint(0, 9))) for _ in range(120)} for _ in range(2)]
    left, right = (spark.createDataFrame([("x" if len(t) % 2 else "y" if most else "x", t) for t in side], "block string, text string") for side in texts)
    same = (lambda a, b: len(a) % 2 == len(b) % 2) if most else (lambda a, b: True)
    want = {(a, b, edits(a, b)) for a, b in product(*texts) if same(a, b) and edits(a, b) <= most}
    assert {tuple(r) for r in edit_pairs(left, right, "block", "text", most).collect()} == want


def test_parcels_by_address(spark):
    homes = [
        ("100", "A", "12 Elm Street, Lowden 94417"), ("101", "A", "14 Elm Street, Lowden 94417"), ("200", "A", "7 Oak Ave"), ("201", "B", "7 Oak Ave"),
        ("300", "A", "No Number Lane"), ("301", "A", None), ("302", "A", ""),
        ("gen-1", "A", " 12  ELM Streat, Lowden 94417"), ("gen-2", "A", "13 Elm Street, Lowden 94417"), ("gen-3", "B", "7 Oak Ave."),
        ("gen-4", "A", "No number lan"), ("gen-5", "A", None), ("gen-6", "A", " "), ("gen-7", "A", "12 Completely Other, 94417"), ("12a", "A", "12 Elm Street, Lowden 94417"),
    ]
    found = {r.APN: (r.parcel, r.edits) for r in match_parcels(spark.createDataFrame(homes, "APN string, county string, address string")).collect()}
    none = (None, None)
    assert found == {"gen-1": ("100", 1), "gen-2": none, "gen-3": (None, 1), "gen-4": ("300", 1), "gen-5": none, "gen-6": none, "gen-7": none, "12a": ("100", 0)}
