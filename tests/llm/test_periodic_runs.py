"""Periodic word runs against a search that tries every period at every place."""

import random

import pytest

from postlytics.llm.periodic_runs import collapse_runs, find_runs


def expected(words, shortest, copies):
    found = []
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if length >= max(shortest, copies * period) and not any(stretch[less:] == stretch[:-less] for less in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest, copies", [(6, 4), (4, 3), (9, 5)])
def test_runs_match_every_period_tried(shortest, copies):
    """Made-up words from few values, half of the texts with a repeating end, several texts at a time."""
    chance = random.Random(shortest)
    for _ in range(600):
        texts = []
        for _ in range(chance.randrange(4)):
            words = [b"%d" % chance.randrange(chance.choice([1, 2, 3, 9])) for _ in range(chance.randrange(70))]
            if words and chance.random() < 0.5:
                start = chance.randrange(len(words))
                period = 1 + (len(words) - start) // chance.randint(3, 10)
                words[start:] = [words[start + i % period] for i in range(len(words) - start)]
            texts.append(words)
        assert find_runs(texts, shortest, copies) == [expected(words, shortest, copies) for words in texts]


def test_very_long_texts():
    """One word repeated, a sequence without any run, and one with very many."""
    assert find_runs([[b"a"] * 50_000], 6, 4) == [[(0, 50_000, 1)]]
    one, other = [b"a"], [b"b"]
    for _ in range(14):
        one, other = one + other, other + one
    assert find_runs([one], 6, 4) == [[]]
    shorter, longer = [b"a"], [b"a", b"b"]
    while len(longer) < 1000:
        shorter, longer = longer, longer + shorter
    assert find_runs([longer], 6, 3) == [expected(longer, 6, 3)]


def test_rows_of_all_kinds(spark):
    """Null and empty texts, repeated and null ids, odd white space, and a column named like a result."""
    text = "\tx no-break space a b a b\n\na b a b  y "
    rows = [(1, text, 0), (1, text, 0), (None, "z z z z z z", 0), (2, None, 0), (3, "", 0), (4, " \n ", 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    runs = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in found]
    whole = (1, [(2, 8, 2)], "x no-break space a b y")
    assert sorted(runs, key=str) == sorted([whole, whole, (None, [(0, 6, 1)], "z"), (2, [], ""), (3, [], ""), (4, [], "")], key=str)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
