"""Mined phrases against plain counting, for made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from skiff.llm.phrases import mine_phrases


def counted(rows, max_words, min_count, top, percent):
    """Phrases of (lang, text) rows, counted one by one."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        own = counts["und" if lang is None else lang]
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i : i + m]) for m in range(1, max_words + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        around = defaultdict(int)
        for p, a in phrases.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    around[p[i : i + m]] = max(around[p[i : i + m]], a)
        scored = []
        for p, a in phrases.items():
            if p in around and 100 * around[p] >= percent * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("max_words", "min_count", "top", "percent"), [(3, 10, 2000, 50), (2, 3, 5, 50), (4, 3, 40, 70)])
def test_phrases(spark, max_words, min_count, top, percent):
    rng = random.Random(max_words)
    words = ["New", "York", "city", "of", "the", "THE", "straße", "co-op", "x"]
    rows = [
        (rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in rng.choices(words, [9, 9, 3, 9, 9, 1, 2, 2, 1], k=rng.randrange(60))))
        for _ in range(300)
    ]
    rows += [("en", None), ("en", ""), ("en", " . , "), ("fr", "a a a a a a a a a a a a"), ("fr", "new york " * 3000), (None, "lone")]
    docs = spark.createDataFrame([(lang, text, "clash", 1) for lang, text in rows], "lang string, text string, phrase string, n int")
    found = mine_phrases(docs, max_words=max_words, min_count=min_count, top=top, subsumed_percent=percent)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == counted(rows, max_words, min_count, top, percent)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", "two words")], "lang string, text string")).collect() == []
