"""The five location rules, including the heuristic's deliberate false positives."""

import pytest

from tagscope.operators.geo import resolve_location

STATES = [("Massachusetts", "MA"), ("Missouri", "MO"), ("District of Columbia", "DC"), ("Washington", "WA"),
          ("Puerto Rico", "PR"), ("Texas", "TX"), ("Georgia", "GA"), ("New York", "NY")]

CASES = [
    ("Arlington, MA", "Massachusetts (MA)"),
    ("Missouri, USA", "Missouri (MO)"),
    ("Washington, DC", "District of Columbia (DC)"),
    ("Washington, USA", "Washington (WA)"),
    ("San Juan, PR", "Puerto Rico (PR)"),
    ("Austin, TX, USA", "Texas (TX)"),
    ("Perth, WA", "Washington (WA)"),
    ("Georgia, Europe", "Georgia (GA)"),
    ("Texas,", "Texas (TX)"),
    ("Toronto, ON", "Non-USA"),
    ("Austin, tx", "Non-USA"),
    ("Texas, US", "Non-USA"),
    ("Brooklyn, New York", "Non-USA"),
    ("Texas", "Not enough information"),
    ("", "Not enough information"),
    (None, "Not enough information"),
    (" Lomunmun ,\tTX  ", "Texas (TX)"),
    ("\tTexas\t, United States", "Texas (TX)"),
]


@pytest.fixture(scope="module")
def resolved(spark):
    states = spark.createDataFrame(STATES, "name string, code string")
    posts = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "post_id long, full_name string")
    return {r.post_id: r.location for r in resolve_location(posts, states).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule(resolved, i):
    assert resolved[i] == CASES[i][1], CASES[i]


def test_row_count_preserved_with_repeated_states(spark):
    states = spark.createDataFrame(STATES + STATES, "name string, code string")
    posts = spark.createDataFrame([(1, "Austin, TX"), (1, "Austin, TX")], "post_id long, full_name string")
    assert resolve_location(posts, states).count() == 2
