"""Input columns named like the operators' own ones stay as they are."""

from skiff.llm.contamination import drop_contaminated
from skiff.llm.html_text import extract_text
from skiff.llm.lines import drop_repeated_lines
from skiff.llm.near_duplicates import drop_near_duplicates
from skiff.llm.site_quality import drop_rejected

NOTICE = "The same notice stands in all of these texts."


def test_columns_stay(spark):
    names = ["_row_key", "_dropped", "_lines", "key", "row", "id"]
    rows = [(i, f"{NOTICE}\nown words of text {i}", "site", "en", *names) for i in range(4)] + [(9, "lone", "site", "en", *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, " + ", ".join(f"{n} string" for n in names))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        # Without ANSI mode the size of a missing array is -1.
        spark.conf.set("spark.sql.ansi.enabled", "false")
        found = drop_repeated_lines(docs)
        assert sorted((r.doc_id, r.n_dropped) for r in found.collect()) == [(0, 1), (1, 1), (2, 1), (3, 0), (9, 0)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    items = spark.createDataFrame([("a", "lone")], "item_id string, text string")
    labels = spark.createDataFrame([(i, False) for i in range(4)], "id long, rejected boolean")
    for kept in (found, drop_near_duplicates(docs), drop_contaminated(docs, items), drop_rejected(docs, labels)):
        assert set(docs.columns) <= set(kept.columns)
        assert {tuple(r) for r in kept.select(names).collect()} == {tuple(names)}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {0, 1, 2, 3}
    pages = extract_text(spark.createDataFrame([(1, "<p>words</p>", "clash")], "page_id long, html string, Text string"))
    assert pages.columns == ["page_id", "text"] and pages.first().text == "words"
