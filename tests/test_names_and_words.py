"""Screen-name spells, repost reach, tag pairs and word leanings on small rows made up for the tests."""

import datetime as dt
import random
from itertools import combinations, groupby

from postlytics.operators.authors import name_spells, repost_reach
from postlytics.operators.hashtags import tag_pairs
from postlytics.operators.ratings import unlisted_words

POSTS = "id long, ts timestamp, user_id long, screen_name string"


def at(hour, minute=0):
    return dt.datetime(2024, 3, 20) + dt.timedelta(hours=hour, minutes=minute)


def test_a_return_to_an_old_name_is_a_new_spell_and_ties_follow_the_id(spark):
    rows = [(1, at(1), 7, "a"), (2, at(30), 7, "a"), (4, at(30, 5), 7, "A"), (3, at(30, 5), 7, "a"), (5, at(31), 7, "a"), (6, None, 7, "x"),
            (7, at(2), None, "x"), (8, at(2), 8, None), (9, at(2), 9, "b")]
    found = sorted(tuple(row) for row in name_spells(spark.createDataFrame(rows, POSTS)).collect())
    assert found == [(7, 1, "a", at(1), at(30, 5), 3), (7, 2, "A", at(30, 5), at(31), 1), (7, 3, "a", at(31), None, 1), (9, 1, "b", at(2), None, 1)]


def test_spells_match_a_walk_through_each_account(spark):
    chance = random.Random(5)
    rows = [(i, at(chance.randrange(9), chance.randrange(3) * 20), chance.randrange(3), chance.choice("aab")) for i in range(400)]
    expected = []
    for user, posts in groupby(sorted(rows, key=lambda row: (row[2], row[1], row[0])), key=lambda row: row[2]):
        spells = [list(spell) for _, spell in groupby(posts, key=lambda row: row[3])]
        ends = [spell[0][1] for spell in spells[1:]] + [None]
        expected += [(user, i + 1, spell[0][3], spell[0][1], end, len(spell)) for i, (spell, end) in enumerate(zip(spells, ends))]
    assert sorted(map(tuple, name_spells(spark.createDataFrame(rows, POSTS)).collect()), key=str) == sorted(expected, key=str)


def test_reach_of_missing_and_own_posts(spark):
    schema = "id long, user_id long, text string, repost_of long, local timestamp_ntz"
    rows = [(1, 7, "x", None, at(0)), (2, 7, "y", 1, at(3)), (3, 8, "y", 1, None), (4, 8, "y", 1, at(2)), (5, None, "y", 99, None)]
    found = {row.post_id: tuple(row)[1:] for row in repost_reach(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: (7, "x", 3, 2, at(2), at(3)), 99: (None, None, 1, 0, None, None)}


def test_pairs_of_a_tag_that_every_post_carries(spark):
    chance = random.Random(2)
    posts = [["#all", *(f"#t{chance.randrange(60)}" for _ in range(chance.randrange(4)))] for _ in range(500)]
    found = {(row.tag_a, row.tag_b): tuple(row)[2:] for row in tag_pairs(spark.createDataFrame([(" ".join(tags),) for tags in posts], "text string")).collect()}
    sets = [set(tags) for tags in posts]
    totals = {tag: sum(tag in tags for tags in sets) for tag in set().union(*sets)}
    pairs = {pair for tags in sets for pair in combinations(sorted(tags), 2)}
    assert found == {(a, b): (sum({a, b} <= tags for tags in sets), totals[a], totals[b]) for a, b in pairs}


def test_exchanged_ratings_negate_every_lean(spark):
    english = spark.createDataFrame([(1, "good new phone", "1"), (2, "new new bug", "1"), (3, "bug", "1"), (4, "other", "1")], "post_id long, text string, dt string")
    lexicon = spark.createDataFrame([("good",)], "word string")

    def lean(ratings):
        consensus = spark.createDataFrame(list(enumerate(ratings, 1)), "post_id long, rating string")
        return {row.word: tuple(row)[1:] for row in unlisted_words(consensus, english, lexicon).collect()}

    found = lean(["positive", "negative", "negative", "neutral"])
    assert found == {"new": (1, 1, 0.5), "phone": (1, 0, 1.0), "bug": (0, 2, -1.0)}
    assert lean(["negative", "positive", "positive", None]) == {word: (n, p, -share) for word, (p, n, share) in found.items()}
    assert lean(["positive", None, None, None])["new"] == (1, 0, 1.0)
