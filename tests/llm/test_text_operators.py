"""Language identification, quality, licences, benchmark leaks and repeated lines on small invented texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from metriclake.llm.batches import passing_tables
from metriclake.llm.decontamination import ItemIndex, find_contamination, plain_words, remove_contaminated
from metriclake.llm.language_id import fit_languages, identify_languages, keep_known_languages
from metriclake.llm.license_scan import LICENSES, scan_licenses
from metriclake.llm.line_dedup import FIRST, _links_in_large_buckets, _similarities, drop_repeated_lines, shingles, similar_lines, sketches
from metriclake.llm.quality_model import score_quality

SYLLABLES = {"aa": "tha ing her on ed th er and".split(), "bb": "über sch ein ung keit ge ßen ich".split()}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_languages_of_unseen_and_odd_texts(spark, corpus):
    learned = fit_languages(corpus.where("doc_id < 200"))
    found = identify_languages(corpus.where("doc_id >= 200").drop("lang"), learned).join(corpus, "doc_id")
    assert found.where("lang_pred = lang and accepted and score between 0.5 and 1").count() == 100
    odd = [(1, None), (2, ""), (3, "12 !? 34"), (4, "ÜBER EINUNG"), (4, "ÜBER EINUNG"), (5, "κόσμος ωραίος " * 30), (None, "thaing " * 200_000)]
    df = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id long, text string, score string")
    got = sorted(((r.doc_id, r.lang_pred, r.accepted) for r in identify_languages(df, learned).collect()), key=repr)
    assert [g[:2] for g in got if g[0] != 5] == [(1, "und"), (2, "und"), (3, "und"), (4, "bb"), (4, "bb"), (None, "aa")]
    assert [g[2] for g in got if g[0] in (1, 5)] == [False, False]
    kept = keep_known_languages(df, learned)
    assert kept.columns == df.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 4]
    assert identify_languages(df.limit(0), learned).count() == 0
    for unlabelled in (corpus.limit(0), corpus.withColumn("lang", F.lit(None).cast("string"))):
        nothing = fit_languages(unlabelled)
        got = identify_languages(corpus, nothing)
        assert got.where("lang_pred = 'und' and score = 0").count() == keep_known_languages(corpus, nothing).count() == 300


def test_quality_separates_noise_from_text(spark, corpus):
    noise = [(1000, "X#9@ |!| %%Q zz$ " * 20, "aa"), (1001, None, "aa"), (1002, "", None), (1000, "X#9@ |!| %%Q zz$ " * 20, "aa")]
    docs = corpus.union(spark.createDataFrame(noise, corpus.schema))
    got = score_quality(docs, corpus.where("doc_id < 250").select("doc_id")).collect()
    assert len(got) == 304
    assert sum(r.keep for r in got if r.doc_id < 300) >= 290
    assert not any(r.keep for r in got if r.doc_id >= 1000)
    assert {r.perplexity for r in got if r.doc_id in (1001, 1002)} == {None}


def test_short_license_notices(spark):
    rows = [
        (1, "Some words.\nLicensed under the Apache License, Version 2.0.\nmore"),
        (2, "licensed   under CC-BY-NC 4.0"), (3, "Released under the MIT License. " * 2), (4, None), (5, ""), (6, "MIT"),
        (7, "This work is licensed under the GNU General Public License, version 3, see above."),
        (7, "This work is licensed under the GNU General Public License, version 3, see above."),
        (8, "the license of the work is under the version of the public and the general terms of the software " * 400),
    ]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, license int")
    got = sorted((r.doc_id, r.first_word, r.n_words, r.license, r.dice) for r in scan_licenses(df).collect())
    gpl = (7, 0, 12, "GPL-3.0", 1.0)
    assert got == [(1, 2, 8, "Apache-2.0", 1.0), (2, 0, 7, "CC-BY-NC-4.0", 1.0), (3, 0, 5, "MIT", 1.0), (3, 5, 5, "MIT", 1.0), gpl, gpl]
    assert scan_licenses(df.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, f"{LICENSES['GPL-3.0'][1]}\n" * 5)], "doc_id long, text string")
    assert sorted(r.first_word for r in scan_licenses(repeated).collect()) == [0, 12, 24, 36, 48]


def test_license_texts_wrapped_and_inside_other_text(spark):
    rng = random.Random(6)
    rows, expected = [], []
    for name, texts in LICENSES.items():
        for text in texts:
            found = text.split()
            if len(found) > 30:
                found[len(found) // 2] = "changed"
            before = rng.randrange(50)
            lines = [" ".join(found[at : at + 9]) for at in range(0, len(found), 9)]
            rows.append((len(rows), sentence(rng, "aa", before) + "\n# " + "\n# ".join(lines) + " " + sentence(rng, "aa", 30)))
            expected.append((len(expected), before, name))
    rows.append((len(rows), LICENSES["MIT"][0] + "\n" + LICENSES["Apache-2.0"][0]))
    expected += [(len(expected), 0, "MIT"), (len(expected), len(re.findall(r"\w+", LICENSES["MIT"][0])), "Apache-2.0")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.license) for r in got) == expected


def test_benchmark_leaks(spark, corpus):
    rng = random.Random(2)
    items = [(i, sentence(rng, "aa", rng.randint(6, 60)) + "\n" + sentence(rng, "bb", rng.randint(1, 9))) for i in range(60)]
    texts = [sentence(rng, "aa", rng.randint(0, 90)) + " " + t + " " + sentence(rng, "bb", 30) for _, t in items]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [(1, None), (2, ""), (3, sentence(rng, "aa", 5000)), (100, texts[0])]
    rows += [(4, items[0][1].split("\n")[0])]  # a question without its answer
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (900, None), (901, " ?! ")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect())
    assert got == sorted([(100 + i, i) for i in range(60)] + [(100, 0)])
    assert sorted(r.doc_id for r in remove_contaminated(docs, bench).collect()) == [1, 2, 3, 4]
    assert find_contamination(docs, bench.limit(0)).count() == 0


def test_a_question_quoted_alone_does_not_hide_the_whole_item():
    rng = random.Random(4)
    question, answer = sentence(rng, "aa", 50), sentence(rng, "bb", 9)
    index = ItemIndex([f"{question}\n{answer}", *(sentence(rng, "aa", 50) for _ in range(20))], 0.5, 0.5)
    for before in range(0, 64, 4):  # the second copy lies across two passages in different ways
        text = " ".join([question, *["filler"] * (200 + before), question, answer, *["filler"] * 100])
        assert [x.item for x in index.find(text)] == [0]
    assert index.find(" ".join([question, *["filler"] * 200, question])) == []


def test_whole_copies_of_long_items():
    rng = random.Random(5)

    def prose(words):  # as in real prose, a few dozen words make up more than half
        return " ".join(f"of{rng.randrange(50)}" if rng.random() < 0.6 else f"noun{rng.randrange(5000)}" for _ in range(words))

    items = [prose(words) + "\n" + prose(12) for words in (200, 300, 500) for _ in range(20)]
    index = ItemIndex(items + [prose(50) for _ in range(100)], 0.5, 0.5)
    for number, item in enumerate(items):
        assert [x.item for x in index.find(f"{prose(number)} {item} {prose(80)}")] == [number]
    assert index.find(prose(3000)) == index.find(items[0].split("\n")[0] + prose(600)) == []


def test_wand_finds_every_item_above_the_score():
    rng = random.Random(3)
    texts = [sentence(rng, "aa", 12) for _ in range(100)]
    index = ItemIndex(texts, 0.3, 0.5)
    for _ in range(50):
        terms = sorted({index._numbers[w] for w in plain_words(sentence(rng, "aa", 40).split())} - {0})
        scores = {}
        for term in terms:
            for item, weight in zip(*index._postings[term], strict=True):
                scores[item] = scores.get(item, 0) + weight
        expected = {item for item, score in scores.items() if score >= 0.3}
        assert {item for item, _ in index._above(terms, 0, 1000)} == expected


def test_repeated_lines(spark, tmp_path):
    long = "a line that is long enough to differ in one letter and still be the same for all practical purposes"
    rows = [
        (1, f"{long}\nunique one\n\nshort", 9), (2, f"  {long.upper()}  \nunique two and other words", 9),
        (3, long.replace("letter", "lettes") + "\nshort\nshort", 9), (4, None, 9), (5, "", 9), (5, "x" * 300_000, 9), (6, "shore", 9),
    ]
    schema = "doc_id long, text string, row int"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "docs"))
    got = drop_repeated_lines(spark.read.parquet(str(tmp_path / "docs")))
    assert sorted(((r.doc_id, r.text, r.lines_dropped) for r in got.collect()), key=repr) == sorted([
        (1, rows[0][1], 0), (2, "unique two and other words", 1), (3, "", 3), (4, None, 0), (5, "", 0), (5, "x" * 300_000, 0), (6, "shore", 0),
    ], key=repr)
    assert got.columns == ["doc_id", "text", "row", "lines_dropped"]
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def test_many_variants_of_a_line_become_one(spark, tmp_path):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words[:at] + ["changed"] + words[at + 1 :]) for at in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "docs"))
    assert drop_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).where(F.col("text") != "").count() == 1


@pytest.mark.parametrize("count", [300, 4000])
def test_copies_are_found_within_a_large_family_of_lines(spark, tmp_path, count):
    # Invented lines from one template with many fillings; every tenth has a copy with a few letters changed.
    rng = random.Random(count)
    words = ["".join(rng.choices("bcdfghklmnprstvz", k=7)) for _ in range(3000)]
    template = "the tower in the region reported a volume of {} and {} megabytes with the signal near {} after {} hours of work"
    lines = [template.format(*rng.choices(words, k=4)) for _ in range(count)]
    copies = {}
    for at in range(0, count, 10):
        start = lines[at].index("signal") - 12
        copies[at] = lines[at][:start] + "xy" + lines[at][start + 2 :]
    assert len(shingles(copies[0]) & shingles(lines[0])) >= 0.8 * len(shingles(copies[0]) | shingles(lines[0]))
    assert len(shingles(lines[1]) & shingles(lines[2])) < 0.75 * len(shingles(lines[1]) | shingles(lines[2]))
    rows = [(at, line) for at, line in enumerate(lines)] + [(count + at, line) for at, line in copies.items()]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    left = {r.doc_id for r in drop_repeated_lines(spark.read.parquet(str(tmp_path / "docs"))).where("text <> ''").collect()}
    found = sum(count + at not in left for at in copies)
    assert found >= 0.97 * len(copies)
    alone = [at for at in range(count) if at % 10]
    assert sum(at in left for at in alone) >= 0.97 * len(alone)


def test_large_buckets_lose_no_similar_lines(spark):
    rng = random.Random(5)
    lines = [sentence(rng, "aa", 12) for _ in range(700)]
    lines += [line + "x" for line in lines[1:]]  # only these pairs are similar, and none is like the first line
    codes = FIRST.signatures(lines)
    rows = [(7, i, int(s), line, i == 0) for i, (line, s) in enumerate(zip(lines, sketches(codes), strict=True))]
    members = spark.createDataFrame(rows, "band long, hash long, sketch long, key string, linked boolean")
    with passing_tables(spark) as passing:
        links = {tuple(sorted(r)) for r in _links_in_large_buckets(members, 0.8, passing).collect()}
    assert links == {(i, i + 699) for i in range(1, 700)}


def test_lines_that_share_one_large_bucket_are_linked(spark):
    # Invented lines: two of similarity 0.8 whose MinHash values mostly differ, among lines unlike them.
    rng = random.Random(8)
    lines = ["hkjoaqpxbzhneqwtwtiuirqihklpyiufrmjwpeapyrboiixeh", "hkjoaqpxbzhneqwtwtiuirqixklpyiufrmjwpeapyrboiixeh"]
    lines += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=49)) for _ in range(100)]
    rows = [(i, line, [7, 100 + i], 0) for i, line in enumerate(lines)]
    links = similar_lines(spark.createDataFrame(rows, "hash long, key string, bands array<long>, sketch long"))
    assert {tuple(sorted(r)) for r in links.collect()} == {(0, 1)}


def test_similarity_of_all_lines_of_two_blocks():
    rng = random.Random(9)
    lines = ["a", "a", "", *(f"the same words and then {sentence(rng, 'aa', 3)}" for _ in range(60))]
    got = _similarities(lines, 30, 30)
    for a, one in enumerate(map(shingles, lines[:30])):
        assert got[a].tolist() == [len(one & two) / len(one | two) for two in map(shingles, lines[30:])]
    assert _similarities(lines, 3, 0)[0, 1] == 1
