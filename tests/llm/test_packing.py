import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from metriclake.llm.packing import Example, Limits, WordTokenizer, pack, pack_examples

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN = Tokenizer.from_file(PATH)

TEXTS = [
    None, "", " \n ", "Hello, world.", "it's 42nd—don't!! e.g., a.b,", "<|endoftext|> x", "ÉTÉ été ΑΣ. İx", "a\tb\x1cc\u00a0d",
    "word " * 9000, "one two three. " * 700, "e\u0301a , \u0301x", *[f"short text number {i}" for i in range(300)],
]


def whole_ids(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 2]


def test_word_memory_gives_the_ids_of_whole_texts():
    tokenizer = WordTokenizer(PATH)
    for text in TEXTS * 2:
        assert [*np.frombuffer(tokenizer.encode(text or ""), "<u4"), 2] == whole_ids(text)


def test_ids_of_random_unicode_equal_those_of_whole_texts():
    tokenizer, rng = WordTokenizer(PATH), random.Random(1)
    texts = ["সময়, সময়.", "पढ़, पढ़.", "J\u030c, ΑΣ. ΣΑΣ", "ﬁn, İstanbul. ẞ"]
    for low, high in ((0x20, 0x250), (0x300, 0x590), (0x900, 0xE00), (0x1E00, 0x2100), (0xAC00, 0xAD00), (0x20, 0x2FFF)):
        texts += ["".join(chr(rng.choice((32, 44, 46, 10, rng.randrange(low, high)))) for _ in range(60)) for _ in range(300)]
    for text in texts:
        assert [*np.frombuffer(tokenizer.encode(text), "<u4"), 2] == whole_ids(text)


@pytest.mark.parametrize("partitions", [1, 3])
def test_every_id_lies_in_one_piece_and_sequences_need_no_padding(spark, partitions):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_examples(df.repartition(partitions), PATH, end_id=2).collect():
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 > 0
    for i, text in enumerate(TEXTS):
        pieces = sorted(documents[i])
        ids = whole_ids(text)
        assert sum((p[1] for p in pieces), []) == ids
        assert [p[0] for p in pieces] == [sum(len(q[1]) for q in pieces[:k]) for k in range(len(pieces))]
        assert {p[2] for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        total = sum(p[1] for p in pieces)
        assert total <= 4096 and total.bit_count() == 1


def test_all_three_limits_hold():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 90, 500).tolist()
    examples = [Example(i, np.arange(n), int(rng.integers(0, n + 1))) for i, n in enumerate(sizes)]
    limits, seen, full = Limits(tokens=100, segments=4, loss_tokens=40), defaultdict(int), 0
    for pieces in pack(iter(examples), limits):
        assert len(pieces) <= 4 and sum(length for _, _, length in pieces) <= 100
        loss = sum(max(0, start + length - max(start, x.prompt)) for x, start, length in pieces)
        assert loss <= 40
        full += sum(length for _, _, length in pieces) == 100
        for example, start, length in pieces:
            assert start == seen[example.key]
            seen[example.key] += length
    assert [seen[i] for i in range(500)] == sizes
    assert full > 50


def test_prompts_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a question here", "an answer")], "doc_id long, ask string, reply string")
    rows = pack_examples(df, PATH, end_id=2, text_col="reply", prompt_col="ask").collect()
    assert sum(r.length for r in rows) == 6 and sum(r.loss_tokens for r in rows) == 3
    assert pack_examples(df.limit(0), PATH, end_id=2, text_col="reply").count() == 0
