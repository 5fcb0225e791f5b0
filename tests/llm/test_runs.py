import random

import numpy as np
import pytest

from metriclake.llm.runs import collapse_runs, lyndon_lengths, word_runs


def runs_by_definition(words, min_length):
    """Every maximal stretch with a period, and without a shorter one."""
    found, count = [], len(words)
    for period in range(1, count // 2 + 1):
        start = 0
        while start + period < count:
            end = start
            while end + period < count and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period))
            if end > start and length >= max(min_length, 2 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        word = [rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 12))]
        expected = [
            max(end - start for end in range(start + 1, len(word) + 1) if all(word[start:end] < word[at:end] for at in range(start + 1, end)))
            for start in range(len(word))
        ]
        assert lyndon_lengths(word).tolist() == expected


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_equal_their_definition(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        words = [b"%d" % rng.randint(0, rng.choice([1, 2, 8])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            words = [words[at if at < start else start + (at - start) % period] for at in range(len(words))]
        assert [tuple(run) for run in word_runs(words, min_length).tolist()] == runs_by_definition(words, min_length)


def test_long_periodic_texts():
    rng = np.random.default_rng(1)
    piece = [b"%d" % x for x in rng.integers(0, 300, 5000)]
    assert word_runs(piece * 4 + [b"end"], 12).tolist() == [[0, 20000, 5000]]
    assert word_runs([b"same"] * 50_000, 12).tolist() == [[0, 50_000, 1]]


def test_texts(spark):
    rows = [
        (1, "start " + "one two three\t" * 5 + "one end"), (1, "start " + "one two three\n" * 5 + "one end"), (2, None), (3, ""), (4, " \n "),
        (5, "a b " * 5), (6, "ha " * 12), (None, "x y " * 6 + "x y " * 6 + "é"),
    ]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(df).collect()))
    assert got == [
        (0, 13, [(0, 12, 1)], "x y é"), (1, 18, [(1, 16, 3)], "start one two three end"), (1, 18, [(1, 16, 3)], "start one two three end"),
        (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 10, [], "a b a b a b a b a b"), (6, 12, [(0, 12, 1)], "ha"),
    ]
    assert collapse_runs(df.limit(0)).count() == 0
