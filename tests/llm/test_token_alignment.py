"""Overlaps of two tokenizations against a plain walk over both, for made-up rows."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from skiff.llm.byte_tokens import ByteTokens, default_ranks
from skiff.llm.token_alignment import align_tokens, default_pieces, merge_pieces, overlaps


def walk(a, b):
    """Links and groups of two lists of token ends, token by token."""
    i = j = 0
    links, groups = [], []
    while i < len(a):
        links.append((i, j))
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            groups.append((i, j))
        elif a[i] < b[j]:
            i += 1
        else:
            j += 1
    return links, groups


def test_pieces_of_equal_work_give_the_same_overlaps():
    rng = np.random.default_rng(5)
    for _ in range(200):
        length = int(rng.integers(1, 60))
        a, b = (np.unique(np.append(rng.integers(1, length + 1, rng.integers(0, length + 1)), length)) for _ in "ab")
        for size in (1, 2, 7, 1000):
            cuts = merge_pieces(a, b, size)
            assert (np.diff(cuts.sum(1))[:-1] == size).all() and (np.diff(cuts, axis=0) >= 0).all()
            links, groups = overlaps(a, b, size)
            assert (sorted(map(tuple, links.tolist())), groups.tolist()) == (walk(a, b)[0], [list(g) for g in walk(a, b)[1]])
    assert [len(x) for x in overlaps(np.zeros(0, np.int64), np.zeros(0, np.int64))] == [0, 0]


@pytest.mark.parametrize("broadcast_rows", [1, 1_000_000])
def test_counts_of_linked_ids(spark, broadcast_rows):
    # Made-up texts; the last ones hold a piece's space sign, control characters and strings of special tokens.
    texts = ["the quick brown fox", "the quick brown fox", "The quickest of all the foxes, 12.5 km away!", None, "", " ", "  two  spaces\n\n", "x", "日本語 und größer 🙂",
             "a▁b", "</s> <|endoftext|> <0x41>", "a\tb\x00c", "word " * 3000, "x" * 5000]
    rows = [(i if i != 7 else None, text, "clash") for i, text in enumerate(texts)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id int, text string, pairs string"), default_ranks(), default_pieces(), broadcast_rows=broadcast_rows)

    with open(default_ranks(), "rb") as file:
        own = ByteTokens(file.read())
    other = sentencepiece.SentencePieceProcessor(model_file=default_pieces())

    def spell(i):
        piece = other.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if other.is_byte(i) else piece.replace("▁", " ").encode()

    documents, counts = [], Counter()
    for i, text, _ in rows:
        a = np.frombuffer(own.encode(" " + text), np.int32).tolist() if text else []
        b = other.encode(text) if text else []
        if not text or {b"".join(own.spelled[x] for x in a), b"".join(map(spell, b))} != {f" {text}".encode()}:
            a, b = [], []
        links, groups = walk(np.cumsum([len(own.spelled[x]) for x in a]), np.cumsum([len(spell(x)) for x in b]))
        linked = [(a[p], b[q]) for p, q in links]
        counts.update(set(linked))
        written = ";".join(
            ",".join(map(str, a[p:q])) + "|" + ",".join(map(str, b[r:s])) for (p, r), (q, s) in zip([(0, 0), *groups], groups, strict=False)
        )
        documents.append((i, len(a), len(b), len(groups), linked, hashlib.sha256(written.encode()).hexdigest() if written else ""))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    expected = [
        (i, a, b, groups, len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links), digest)
        for i, a, b, groups, links, digest in documents
    ]
    assert sum(x[1] == 0 for x in expected) == 3
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), default_ranks(), default_pieces()).collect() == []
