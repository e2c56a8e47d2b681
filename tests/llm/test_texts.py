"""Line removal, benchmark overlap, quality and passages against plain Python over made-up rows."""

import random
import re

import numpy as np
import pytest

from skiff.llm.contamination import benchmark_overlap, drop_contaminated
from skiff.llm.lines import drop_repeated_lines
from skiff.llm.passages import best_chains, repeated_passages
from skiff.llm.quality_rules import fit_rules, judge_quality
from skiff.llm.site_quality import drop_rejected, judge_by_text_and_site

DOCS = "doc_id long, text string, lang string, source string, n_lines string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "site", "clash") for i, t in rows], DOCS)


def test_repeated_lines(spark):
    notice = "All rights are reserved here."
    rows = [
        (1, f"first\n {notice.upper()}\t\nlast"), (2, f"{notice}\n{notice}"), (3, f"{notice}\n\nend"), (3, f"{notice}\n\nend"),
        (4, "short\nshort"), (5, None), (6, ""), (None, f"{notice}\nno id"), (7, "a line of two documents only"), (8, "a line of two documents only"),
    ]
    found = drop_repeated_lines(docs(spark, rows))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == sorted([
        (1, "first\nlast", 3, 1), (2, "", 2, 2), (3, rows[2][1], 3, 0), (3, rows[2][1], 3, 0), (4, "short\nshort", 2, 0),
        (5, "", 1, 0), (6, "", 1, 0), (0, "no id", 2, 1), (7, rows[8][1], 1, 0), (8, rows[9][1], 1, 0),
    ])
    assert drop_repeated_lines(docs(spark, [])).collect() == []


def test_benchmark_overlap(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    items = [(f"i{k}", " ".join(rng.choices(words, k=n))) for k, n in enumerate([30, 12, 10, 9, 3, 1])] + [(None, None), ("i1", "")]
    items[5] = ("i5", "Zebra")
    rows = []
    for i in range(60):
        text = rng.choices(words, k=rng.randrange(40))
        item = items[i % 6][1].split()
        start = rng.randrange(len(item))
        at = rng.randrange(len(text) + 1)
        text[at:at] = item[start : start + rng.choice([9, 10, 30])] if i % 2 else item
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(text).upper()))
    rows += [(100, None), (101, ""), (102, "..."), (None, items[0][1]), (1, items[0][1]), (103, "zebras")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    expected = []
    for i, text in rows:
        own, hit, held = split(text), set(), set()
        for name, item in items:
            item = split(item)
            size = min(10, len(item))
            for window in ([item[k : k + size] for k in range(len(item) - size + 1)] if item else []):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == window:
                        hit.update(range(at, at + size))
                        held.add(name or "")
        expected.append((i or -1, len(own), len(hit), sorted(held), bool(hit)))
    table, benchmark = docs(spark, rows), spark.createDataFrame(items, "item_id string, text string")
    found = [(r.doc_id or -1, r.n_words, r.n_hit, r.items, r.contaminated) for r in benchmark_overlap(table, benchmark).collect()]
    assert sorted(found) == sorted(expected)
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns
    assert left.count() == sum(not e[4] for e in expected)
    assert benchmark_overlap(table.limit(0), benchmark).collect() == []
    assert not any(r.contaminated for r in benchmark_overlap(table, benchmark.limit(0)).collect())


def test_rules_learn_common_flaws():
    votes = np.array([[1, 1, 1, 1], [1, 1, -1, -1], [-1, 1, 1, 1], [0, 0, 0, 0]])
    good = fit_rules(votes, np.array([9000.0, 800.0, 5.0, 10.0]))
    assert good[0] == good[3] == 1 and good[1] < 0.01


def test_quality_rules(spark):
    rng = random.Random(5)
    clean = [(i, " ".join(rng.choice("abcdefgh") * rng.randrange(3, 7) + str(rng.randrange(999)) for _ in range(60))) for i in range(200)]
    noisy = [(1000 + i, re.sub(" ", "*** ", t)) for i, t in clean[:20]]
    loop = [(2000, "same words again and again here " * 20), (2001, None), (2002, ""), (2003, "too few words")]
    found = {r.doc_id: r for r in judge_quality(docs(spark, clean + noisy + loop)).collect()}
    assert all(found[i].kept for i, _ in clean)
    assert not any(found[i].kept for i, _ in noisy)
    assert all(found[i].base_failed and not found[i].kept for i, _ in loop)
    assert found[2001].n_words == 0 and found[2000].n_repeat_words == 120
    assert judge_quality(docs(spark, [])).collect() == []


def test_text_and_site_classifier(spark):
    # The word "vexum" is made up for the test; only documents to reject hold it.
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "abcdefghijklmnop" for b in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["vexum"] * (i % 5 == 0))) for i in range(600)]
    table = docs(spark, [*rows, (700, None), (701, ""), (None, "vexum alone"), (5, rows[5][1])])
    labels = spark.createDataFrame([(i, i % 5 == 0) for i in range(300)] + [(None, True), (400, None)], "id long, rejected boolean")
    found = judge_by_text_and_site(table, labels).collect()
    assert len(found) == 604
    assert all(r.kept == (r.doc_id % 5 != 0) for r in found if r.doc_id is not None and r.doc_id < 600)
    assert all(r.kept for r in found if r.doc_id in (700, 701))
    left = drop_rejected(table, labels)
    assert left.columns == table.columns and left.count() == 482
    assert judge_by_text_and_site(table.limit(0), labels).collect() == []
    assert judge_by_text_and_site(table, labels.limit(0)).count() == 604


def test_rare_sites_follow_the_level_above(spark):
    rows = [(i, f"plain words {i}", "en", "large", None) for i in range(50)] + [(99, "plain words", "en", "small", None)]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(50)], "id long, rejected boolean")
    rates = {r.doc_id: r.site_rate for r in judge_by_text_and_site(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert abs(rates[99] - rates[1]) < 0.05


def test_repeated_passages(spark):
    rng = random.Random(11)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    passage = fresh(80)
    changed = [w if k % 20 else "new" for k, w in enumerate(passage)]
    rows = [(i, " ".join(fresh(30 + i) + (passage if i % 2 else changed) + fresh(20))) for i in range(12)]
    rows += [(50, " ".join(fresh(100) + passage[:30])), (51, None), (52, ""), (None, " ".join(passage))]
    found = repeated_passages(docs(spark, rows)).collect()
    assert {r.doc_id for r in found} == set(range(1, 12)) and {r.other_doc_id for r in found} == {0}
    for r in found:
        assert abs(r.start_word - (30 + r.doc_id)) <= 1 and abs(r.end_word - (110 + r.doc_id)) <= 1
        assert 74 <= r.n_equal <= r.end_word - r.start_word
    assert repeated_passages(docs(spark, [])).collect() == []


def test_passages_with_other_text_between(spark):
    rng = random.Random(12)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    top, end = fresh(60), fresh(60)
    rows = [(i, " ".join(top + fresh(gap) + end)) for i, gap in enumerate([100, 100, 60, 40])]
    found = {(r.doc_id, r.start_word, r.end_word, r.n_equal) for r in repeated_passages(docs(spark, rows)).collect()}
    assert found == {(i, a, a + 60, 60) for i, gap in [(1, 100), (2, 60), (3, 40)] for a in (0, 60 + gap)}


def test_edited_passages(spark):
    rng = random.Random(13)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    rows = []
    for i in range(60):
        passage, every = fresh(60 + 20 * (i % 2)), (10, 8)[i % 2]
        changed = [w if k % every != every - 1 else "new" for k, w in enumerate(passage)]
        rows += [(2 * i, " ".join(fresh(40) + passage + fresh(40))), (2 * i + 1, " ".join(fresh(70) + changed + fresh(9)))]
    found = {(r.doc_id, r.other_doc_id) for r in repeated_passages(docs(spark, rows)).collect()}
    assert found == {(2 * i + 1, 2 * i) for i in range(60)}


@pytest.mark.parametrize("edit", [5, 6, 8, "deleted"])
def test_most_passages_with_many_edits_are_found(spark, edit):
    rng = random.Random(15)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    rows = []
    for i in range(100):
        passage = fresh(60)
        changed = [w for k, w in enumerate(passage) if k % 12 != 7] if edit == "deleted" else [w if k % edit != edit - 1 else "new" for k, w in enumerate(passage)]
        rows += [(2 * i, " ".join(fresh(40) + passage + fresh(40))), (2 * i + 1, " ".join(fresh(70) + changed + fresh(9)))]
    found = {(r.doc_id, r.other_doc_id) for r in repeated_passages(docs(spark, rows)).collect()}
    assert found <= {(2 * i + 1, 2 * i) for i in range(100)} and len(found) >= 90


def test_whole_copies_and_repeated_words(spark):
    rng = random.Random(16)
    text, clean = (" ".join(f"w{rng.randrange(10**9)}" for _ in range(200)) for _ in "ab")
    rows = [(3, text), (1, text), (2, text), (2, "x"), (4, "again " * 3000), (5, "again " * 2000 + "end"), (6, clean), (7, "three short words")]
    found = {(r.doc_id, r.other_doc_id, r.start_word, r.end_word) for r in repeated_passages(docs(spark, rows)).collect()}
    assert {f[:2] for f in found} == {(2, 1), (3, 1), (5, 4)} and (3, 1, 0, 200) in found and (5, 4, 0, 2000) in found


def test_parts_with_different_first_holders(spark):
    rng = random.Random(14)

    def fresh(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    one, two = fresh(40), fresh(40)
    texts = [fresh(30) + one, two + fresh(30), one[-20:] + two[:20] + fresh(30), fresh(20) + one + two, one + two + fresh(20)]
    found = [tuple(r) for r in repeated_passages(docs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()]
    assert found == [(4, 0, 80, 3, 20, 100, 80)]


def test_chains_rise_in_both_texts():
    at, other = np.array([0, 10, 20, 30, 5000]), np.array([100, 110, 5, 130, 140])
    assert [c.tolist() for c in best_chains(at, other)][0] == [0, 1, 3]
