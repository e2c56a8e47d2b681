"""Byte tokens against a public implementation of the same vocabulary, for made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from skiff.llm.byte_tokens import PIECES, ByteTokens, decode, default_ranks, encode, encode_edits, token_digests

# Made up for the tests: odd white space, endings after an apostrophe, long runs, strings of special tokens.
TEXTS = [
    "It's what they'll say: don't!", "", "  two  spaces \n\n\t end  ", "größer 日本語 🙂🙂", "a\x00b\x1c\x85", "<|endoftext|></s>", "1234567 and 3.14",
    "-" * 700, " " * 3000, "ab" * 3000, "the " * 2000, "'r'e're",
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_ranks(), "rb") as file:
        return ByteTokens(file.read())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})


def ids(encoded):
    return np.frombuffer(encoded, np.int32).tolist()


def test_random_words_and_joined_tokens(vocabulary, reference):
    rng, tokens = random.Random(2), list(vocabulary.ranks)
    for k in range(4000):
        text = [
            "".join(rng.choices("abe", k=rng.randrange(14))), "".join(rng.choices("etaoinshr", k=rng.randrange(30))),
            rng.choice("-=* a") * rng.randrange(150), b"".join(rng.choices(tokens, k=rng.randrange(5))).decode("utf-8", "replace"),
        ][k % 4]
        assert ids(vocabulary.encode(text)) == reference.encode_ordinary(text)


def test_long_texts_are_cut_where_a_piece_starts(vocabulary, reference, monkeypatch):
    monkeypatch.setattr("skiff.llm.byte_tokens.STRETCH", 5)
    for text in TEXTS:
        assert ids(vocabulary.encode(text)) == reference.encode_ordinary(text)


def test_stored_last_tokens_take_appends_and_changes(vocabulary):
    rng = random.Random(4)
    for _ in range(300):
        data = "".join(rng.choices("etaoinshr", k=rng.randrange(500))).encode()
        last = vocabulary.last_tokens(data, [-1])
        more = data + "".join(rng.choices("etaoin", k=9)).encode()
        assert vocabulary.last_tokens(more, list(last)) == vocabulary.last_tokens(more, [-1])
        start = rng.randrange(len(data) + 1)
        end, new = min(len(data), start + rng.randrange(5)), "".join(rng.choices("etaoin", k=rng.randrange(6))).encode()
        assert vocabulary.changed(data, last, start, end, new) == vocabulary.last_tokens(data[:start] + new + data[end:], [-1])


def test_documents_and_their_edits(spark, vocabulary, reference):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "no id"), (99, None)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id int, text string, decoded string")
    tokens = encode(docs, default_ranks())
    expected = [(i, reference.encode_ordinary(text or "")) for i, text in rows]
    assert sorted(map(tuple, tokens.collect()), key=str) == sorted(expected, key=str)
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in decode(tokens, default_ranks()).collect()) == sorted((str(i), text or "") for i, text in rows)
    digests = [
        (i, len(x), hashlib.sha256(np.array(x, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        for (i, x), (_, text) in zip(expected, rows, strict=True)
    ]
    assert sorted(map(tuple, token_digests(docs, default_ranks()).collect()), key=str) == sorted(digests, key=str)

    rng, edits = random.Random(6), []
    for i in range(400):
        old = " ".join(rng.choices(["it's", "the", " ", "\n", "ünder", "12", "!?", "x" * 30], k=rng.randrange(12)))
        at = rng.randrange(len(old) + 1)
        new = old[:at] + rng.choice(["", " ", "x", "'s", " new ", "\n"]) + old[at + rng.randrange(5) :]
        edits.append((i, old if i % 50 else None, reference.encode_ordinary(old), new if i % 60 else None))
    found = encode_edits(spark.createDataFrame(edits, "doc_id int, old_text string, ids array<int>, text string"), default_ranks())
    assert {r.doc_id: r.ids for r in found.collect()} == {i: reference.encode_ordinary(new or "") for i, _, _, new in edits}


def test_no_documents(spark):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string"), default_ranks()).collect() == []
