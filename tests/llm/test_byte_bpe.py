import os
import random

import numpy as np
import tiktoken

from metriclake.llm.byte_bpe import SPLIT, ByteTokenizer, decode_ids, encode_texts, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PLAIN = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=read_ranks(PATH), special_tokens={})

TEXTS = [
    None, "", " ", "  \n \t  x", "Hello, world. It's  two   spaces\n\nand lines \r\n end ", "<|endoftext|> is ordinary",
    "日本語の文章 and 🙂🙂 é é   x", "a" * 5000, "a\x1cb \x1f c \x85 d", "word " * 3000, "﻿\U0010ffff \x00",
]


def as_ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_ids_equal_those_of_another_library():
    tokenizer, rng = ByteTokenizer(PATH), random.Random(1)
    pieces = ["a", "aa", " ", "  ", "\n", "\t", " ", "\x1c", "'s", "'", "12", "é", "日", "🙂", "-", "--", ".", "the", " of", "Ünï"]
    mixed = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)]
    for text in [x or "" for x in TEXTS] + mixed:
        assert as_ids(tokenizer.encode(text)) == PLAIN.encode_ordinary(text)


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr("metriclake.llm.byte_bpe.CHARACTERS_KEPT", 50)
    monkeypatch.setattr("metriclake.llm.byte_bpe.CHARACTERS_AT_ONCE", 20)
    tokenizer = ByteTokenizer(PATH)
    for text in ["one two three four", "two five " + "x" * 60 + " six", "one two", "seven eight nine ten eleven"] * 3:
        assert as_ids(tokenizer.encode(text)) == PLAIN.encode_ordinary(text)


def test_round_trip_and_starts(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(df, PATH)
    back = decode_ids(encoded.select("doc_id", "starts", "ids", "n_tokens"), PATH).collect()
    assert len(back) == len(rows)
    for row in back:
        text = TEXTS[row.doc_id] or ""
        assert bytes(row.decoded).decode() == text
        tokens = [PLAIN.decode_single_token_bytes(i) for i in PLAIN.encode_ordinary(text)]
        assert row.n_tokens == len(tokens)
        before = [len(b"".join(tokens[:at]).decode(errors="ignore")) for at in range(min(50, len(tokens)))]
        assert as_ids(row.starts)[:50] == before
    assert encode_texts(df.limit(0), PATH).count() == 0


def test_pieces_of_a_split_character_join(spark):
    ids = PLAIN.encode_ordinary("🙂")
    assert len(ids) > 1
    pieces = [(at, np.array([i], "<u4").tobytes()) for at, i in enumerate(ids)] + [(9, None), (10, np.array([10**6], "<u4").tobytes())]
    got = {r.at: r.decoded for r in decode_ids(spark.createDataFrame(pieces, "at int, ids binary"), PATH).collect()}
    assert b"".join(bytes(got[at]) for at in range(len(ids))).decode() == "🙂"
    assert got[9] is None and got[10] == b""
