"""Near-duplicate groups against all pairs of full shingle sets."""

import itertools
import random
import re

import numpy as np
import pytest

from skiff.llm.components import connected_components
from skiff.llm.near_duplicates import band_rows, drop_near_duplicates, near_duplicates, parities

SCHEMA = "doc_id long, text string, node string"


def shingles(text, size):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size, percent):
    """The smallest id that links reach, by comparing every pair."""
    sets, root = {i: shingles(t, size) for i, t, *_ in rows}, {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(words, share, rng):
    return [w if rng.random() > share else f"edit{rng.random()}" for w in words]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    # Copies of one text with more and more edits: some are only like the original, some like nothing.
    rng, rows = random.Random(size), []
    for family in range(6):
        base = [f"w{family}x{rng.randrange(400)}" for _ in range(120)]
        rows += [(100 * family + i, " ".join(edited(base, i / 600, rng)), None) for i in range(40)]
    rows += [(9001, None, None), (9002, "", None), (9003, " \t\n", None), (9004, "One Word", None), (9005, "one word", None)]
    rng.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_rows_without_ids_and_repeated_rows(spark):
    text = "these made up words are repeated by every row of the test"
    rows = [(None, text, "x"), (5, text, "y"), (5, text, "y"), (7, text, None), (None, "nothing else has these words at all", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = sorted(near_duplicates(df).collect(), key=lambda r: (r.doc_id or 0, r.component_id or 0))
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [
        (None, None, True), (None, 5, False), (5, 5, True), (5, 5, True), (7, 5, False),
    ]
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, rows[4][1]), (5, text)]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(df).collect() == []
    assert drop_near_duplicates(df).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (100, 100), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_bands_find_pairs_at_the_threshold():
    for percent in (50, 80, 85, 95):
        rows = band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (192 // rows) <= 1e-6


def test_parities_never_exceed_the_difference_of_two_sets():
    rng = random.Random(3)
    sets = [set(), *({rng.randrange(3000) * 7919 for _ in range(rng.randrange(1, 900))} for _ in range(30))]
    found = parities(np.array([x for s in sets for x in sorted(s)], np.uint64), np.array([len(s) for s in sets])).to_pylist()
    assert not any(found[0])
    for (a, own), (b, other) in itertools.combinations(zip(sets, found, strict=True), 2):
        assert sum(((x ^ y) % 2**64).bit_count() for x, y in zip(own, other, strict=True)) <= len(a ^ b)
