"""The word model against a plain version of the same estimates."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metriclake.llm import quality_model
from metriclake.llm.quality_model import score_quality
from metriclake.llm.word_ngrams import WORD


def padded(text, order):
    return ["<s>"] * (order - 1) + WORD.findall(text.lower()) + ["</s>"]


def plain_model(texts, order):
    """Log2 probability of a word after others, by recursion over dictionaries."""
    levels = {order: Counter(tuple(w[i : i + order]) for w in (padded(t, order) for t in texts) for i in range(len(w) - order + 1))}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(gram[1:] for gram in levels[size + 1])
    discounts, followers = {}, {}
    for size, counts in levels.items():
        t = [sum(n == k for n in counts.values()) for k in range(1, 5)]
        share = t[0] / max(t[0] + 2 * t[1], 1)
        discounts[size] = [min(max(k - (k + 1) * share * t[k] / max(t[k - 1], 1), 0.1), k - 0.1) for k in (1, 2, 3)]
        followers[size] = defaultdict(list)
        for gram, n in counts.items():
            followers[size][gram[:-1]].append(n)

    def probability(gram):
        size = len(gram)
        if not size:
            return 1 / (len(levels[1]) + 1)
        after = followers[size].get(gram[:-1])
        if not after:
            return probability(gram[1:])
        cut = [discounts[size][min(n, 3) - 1] for n in after]
        n = levels[size][gram]
        own = n - discounts[size][min(n, 3) - 1] if n else 0
        return (own + sum(cut) * probability(gram[1:])) / sum(after)

    return probability


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    made = {i: " ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 60))) for i in range(120)}
    return made | {200: "never seen, at all!", 201: "w1", 202: None, 203: " \n\t ", 204: ""}


@pytest.mark.parametrize(("order", "common"), [(1, 1000), (2, 1000), (2, 30), (3, 0)])
def test_perplexities_equal_those_of_a_plain_model(spark, monkeypatch, texts, order, common):
    monkeypatch.setattr(quality_model, "COMMON_GRAMS", common)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*texts.items(), (5, texts[5])]], "doc_id long, text string, lang string, key int")
    held_out = {r[0] for r in docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).select("doc_id").collect()}
    # The repeated row trains twice.
    probability = plain_model([texts[i] for i in [*range(80), 5] if i not in held_out], order)
    got = score_quality(docs, docs.where("doc_id < 80").select("doc_id"), order=order).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = padded(texts[row.doc_id] or "", order)
        if len(words) == order:
            assert row.perplexity is None and not row.keep
        else:
            bits = [-math.log2(probability(tuple(words[i : i + order]))) for i in range(len(words) - order + 1)]
            assert row.perplexity == pytest.approx(2 ** (sum(bits) / len(bits)), rel=1e-4)


def test_word_order_matters(spark):
    # Invented sentences in which every word has few successors.
    rng = random.Random(3)

    def walk(length):
        at, out = rng.randrange(200), []
        for _ in range(length):
            out.append(f"word{at}")
            at = (at * 7 + rng.choice([1, 2, 3])) % 200
        return out

    good = [" ".join(walk(60)) for _ in range(1200)]
    shuffled = [" ".join(rng.sample(w, len(w))) for w in (walk(60) for _ in range(50))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + shuffled)], "doc_id long, text string, lang string")
    got = score_quality(docs, docs.where("doc_id < 1000").select("doc_id"))
    assert got.where("doc_id between 1000 and 1199 and keep").count() >= 190
    assert got.where("doc_id >= 1200 and keep").count() == 0


def test_without_trusted_text_or_documents(spark, texts):
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, lang string")
    got = score_quality(docs, docs.limit(0).select("doc_id")).collect()
    assert sum(r.keep for r in got) == len(texts) - 3 and {r.perplexity for r in got} == {1.0, None}
    assert score_quality(docs.limit(0), docs.select("doc_id")).count() == 0
