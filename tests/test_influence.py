"""Influence scores against a linear solver, on made-up links."""

import random

import numpy as np
import pytest

from postlytics.operators.influence import influence, repost_links

LINKS = "source long, target long, weight long"


def exact(links, damping=0.85):
    accounts = sorted({end for source, target, _ in links for end in (source, target)})
    place = {account: i for i, account in enumerate(accounts)}
    passed = np.zeros((len(accounts), len(accounts)))
    for source, target, weight in links:
        passed[place[target], place[source]] += weight
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.where(given > 0, given, 1), 1 / len(accounts))
    scores = np.linalg.solve(np.eye(len(accounts)) - damping * passed, np.full(len(accounts), (1 - damping) / len(accounts)))
    return dict(zip(accounts, scores))


def random_links(seed):
    """Some accounts that repost nobody, some in circles, one that half of all repost."""
    chance = random.Random(seed)
    pairs = {(chance.randrange(30), chance.randrange(40)) for _ in range(70)} | {(i, 0) for i in range(1, 20)} | {(50, 51), (51, 50), (51, 52)}
    return [(source, target, chance.randint(1, 9)) for source, target in sorted(pairs) if source != target]


@pytest.mark.parametrize("links", [random_links(1), random_links(2), [(1, 2, 1), (2, 1, 5)], [(1, 2, 3)], [(1, 2, 1), (2, 3, 1), (3, 1, 1), (4, 1, 1)]])
def test_scores_match_a_linear_solver(spark, links):
    rows = influence(spark.createDataFrame(links, LINKS)).collect()
    expected = exact(links)
    assert {row.account_id for row in rows} == expected.keys() and len(rows) == len(expected)
    assert sum(row.score for row in rows) == pytest.approx(1, abs=1e-9)
    for row in rows:
        assert row.score == pytest.approx(expected[row.account_id], rel=1e-3)
        assert row.reposted == sum(weight for _, target, weight in links if target == row.account_id)
        assert row.reposts == sum(weight for source, _, weight in links if source == row.account_id)


def test_equal_factors_change_nothing(spark):
    links = random_links(3)
    one, other = ({row.account_id: row.score for row in influence(spark.createDataFrame([(s, t, w * factor) for s, t, w in links], LINKS)).collect()}
                  for factor in (1, 7))
    assert one == pytest.approx(other)


def test_no_links(spark):
    assert influence(spark.createDataFrame([], LINKS)).count() == 0


def test_links_count_each_post_once(spark):
    schema = "id long, user struct<id: long>, retweeted_status struct<user: struct<id: long>>"
    rows = [(1, (7,), ((8,),)), (1, (7,), ((8,),)), (2, (7,), ((8,),)), (3, (7,), ((7,),)), (None, (7,), ((9,),)), (4, (7,), None), (5, (None,), ((8,),)), (6, None, ((8,),))]
    assert [tuple(row) for row in repost_links(spark.createDataFrame(rows, schema)).collect()] == [(7, 8, 2)]
