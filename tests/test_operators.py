"""Tests comparing shared operators with equivalent plain Spark or Python implementations."""

import random
from collections import Counter, defaultdict
from functools import partial
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from subtide.functions.numbers import sum_money, integer_part
from subtide.learning.indicators import fit_odds_ratios
from subtide.operators.frames import collect_bounded, run_in_parallel, create_local_df
from subtide.operators.running import running_totals
from subtide.operators.sequences import count_transitions
from subtide.operators.skew import as_of_join, find_hot_keys, salted_join
from subtide.operators.walks import expected_visits
from tests.support.compare import assert_same_rows
from tests.support.models import fit_logistic_regression


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(12_000).selectExpr("id", key_expr, "int(id % 37) AS day")


def test_find_hot_keys_returns_only_skewed_keys(facts):
    assert dict(find_hot_keys(facts, ["key"]).collect()) == {0: 5, None: 4}


def test_hot_key_count_is_capped(spark):
    assert (
        find_hot_keys(
            spark.range(200_000).selectExpr("id % 100 AS key"), ["key"]
        ).count()
        == 64
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(
        facts, lookup_df, find_hot_keys(facts, ["key"]), ["key"], "id", how
    )
    assert_same_rows(salted_df.collect(), facts.join(lookup_df, "key", how).collect())


def test_as_of_join_returns_latest_change_on_or_before_each_day(spark, facts):
    changes = [(key, day, 100 * key + day) for key in (0, 2, 5) for day in (3, 4, 20)]
    changes_df = create_local_df(spark, changes, "key bigint, day int, value int")
    joined_df = as_of_join(
        facts,
        changes_df,
        find_hot_keys(facts, ["key"]),
        "key",
        "day",
        "value",
        spread_by="id",
    )
    expected = [
        (
            *fact,
            max(
                (
                    value
                    for key, day, value in changes
                    if key == fact.key and day <= fact.day
                ),
                default=None,
            ),
        )
        for fact in facts.collect()
    ]
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize(
    "days", [[1], [None, 1, 2, 3]], ids=["all on one day", "several days"]
)
def test_transitions_are_counted_across_chunks_of_a_long_sequence(spark, days):
    rng = random.Random(0)
    event_ids = [*rng.sample(range(10**6), 9_000), -(2**63), 2**63 - 1]
    events = [
        (
            rng.choice([0, 0, rng.randrange(300)]),
            rng.choice(days),
            event_id,
            rng.choice("abc"),
        )
        for event_id in event_ids
    ]
    sequences = defaultdict(list)
    for key, _, _, state in sorted(events, key=lambda event: (event[1] or 0, event[2])):
        sequences[key].append(state)
    expected = Counter(
        transition
        for states in sequences.values()
        for transition in zip([None, *states], states)
    )

    events_df = create_local_df(
        spark, events + events[:500], "key int, day int, number bigint, state string"
    )
    transitions_df = count_transitions(events_df, "key", "day", "number", "state")
    assert {
        (row.previous, row.state): row.steps for row in transitions_df.collect()
    } == expected


def test_running_totals_forward_fill_missing_steps(spark):
    changes_df = create_local_df(
        spark, [(None, 1, 5), (None, 3, -2)], "name string, step int, change int"
    )
    totals_df = running_totals(
        changes_df, ["name"], "step", {"total": "change"}, first=lit(0), last=lit(4)
    )
    assert sorted(totals_df.drop("name").collect()) == [
        (0, 0, 0),
        (1, 5, 5),
        (2, 0, 5),
        (3, -2, 3),
        (4, 0, 3),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_actions_run_concurrently_with_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def action(name):
        spark.sparkContext.setLocalProperty("action", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("action")

    assert run_in_parallel(
        spark, [partial(action, "left"), partial(action, "right")]
    ) == ["left", "right"]


@pytest.mark.parametrize(
    "states_per_block", [100, 12], ids=["one block", "several blocks"]
)
def test_expected_visits_match_fundamental_matrix(spark, states_per_block):
    rng = np.random.default_rng(0)
    transition_counts = (rng.random((40, 40)) < 0.05) * rng.integers(
        0, 5, (40, 40)
    ) + np.eye(40, k=1)
    transition_counts[7, 8] = transition_counts[8, 7] = 10_000
    probabilities = transition_counts / (
        1 + transition_counts.sum(axis=1, keepdims=True)
    )
    transitions = [
        (str(i), str(j), probabilities[i, j])
        for i, j in np.argwhere(transition_counts).tolist()
    ]
    transitions_df = create_local_df(
        spark, transitions, "source string, target string, chance double"
    )
    result_df = expected_visits(transitions_df, "0", "39", states_per_block).select(
        "state", "from_start", "from_itself", "to_end"
    )
    visits = np.linalg.inv(np.eye(40) - probabilities)
    assert_same_rows(
        result_df.collect(),
        [(str(i), visits[0, i], visits[i, i], visits[i, 39]) for i in range(40)],
    )


def test_sum_money_is_exact_across_full_amount_range(spark):
    amounts_df = spark.range(200_000).selectExpr(
        "cast(xxhash64(id) % 10000000000 * 0.01 AS decimal(10,2)) AS amount"
    )
    actual, expected = amounts_df.agg(sum_money("amount"), F.sum("amount")).first()
    assert actual == expected


def test_integer_part_rounds_up_only_within_tolerance(spark):
    values_df = create_local_df(
        spark, [(0.0,), (0.999999,), (0.9999996,), (2.7,), (None,)], "value double"
    )
    assert [row[0] for row in values_df.select(integer_part("value")).collect()] == [
        0,
        0,
        1,
        2,
        None,
    ]


def test_weighted_fit_matches_fit_on_repeated_rows(spark):
    rng = random.Random(0)
    rows = [
        (rng.sample("abcdef", rng.randint(1, 3)), rng.randint(0, 1), rng.randint(1, 9))
        for _ in range(200)
    ]
    repeated_rows = [row for row in rows for _ in range(row[2])]
    x = np.array(
        [[name in names for name in "abcdef"] for names, _, _ in repeated_rows],
        dtype=int,
    )
    expected = np.exp(
        fit_logistic_regression(x, np.array([label for _, label, _ in repeated_rows]))[
            1:
        ]
    )
    result_df = fit_odds_ratios(
        create_local_df(spark, rows, "names array<string>, label int, copies bigint")
    )
    assert_same_rows(
        result_df.select("name", "odds_ratio").collect(), zip("abcdef", expected), 1e-6
    )
