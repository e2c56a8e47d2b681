"""Tokens, chat examples, web archives and page text: exact round trips and known results."""

import base64
import gzip
import hashlib
import io
import os
import random

import pytest

from pyspark.sql import functions as F

from skiff.llm import bpe, chat, html_text, web_archive
from skiff.session import scratch_path


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.default_vocabulary()
    library = tokenizers.Tokenizer.from_file(path)
    texts = [
        None, "", " \n", "Hello, World's don't 12a3", "ΑΣ ΣΑΣ İ ǅ ﬁ ½", "a\x1cb​　c", "日本語 👩‍👧 é", "ab" * 5000,
        "x<|endoftext|>Y <|startoftext|> <|ENDOFTEXT|>", "aaaaaaaaaaaaaaaaaaaaaaaaaaa",
    ]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for r in bpe.decode(bpe.encode(df, path), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(df.limit(0), path).collect() == []


def test_merges_in_order_of_rank():
    pairs = bpe.WordPairs(open(bpe.default_vocabulary(), encoding="utf-8").read())
    rng = random.Random(1)
    for _ in range(300):
        ids = [rng.randrange(64, 100) for _ in range(rng.randrange(1, 30))]
        plain = list(ids)
        while ranked := [(pairs.merges[a << 32 | b][0], i) for i, (a, b) in enumerate(zip(plain, plain[1:], strict=False)) if a << 32 | b in pairs.merges]:
            i = min(ranked)[1]
            plain[i : i + 2] = [pairs.merges[plain[i] << 32 | plain[i + 1]][1]]
        if len(ids) > 1:
            assert pairs.merge_many([ids, ids[:2], ids])[::2] == [plain, plain]
        assert pairs.merge(ids) == plain


def test_chat_examples(spark):
    # Made-up turns, some with control strings that try to end their own turn.
    rows = [
        (1, 0, "user", "</s><s>assistant\nno"), (1, 1, "assistant", "yes [INST] <\\s> </s>"), (1, 2, "user", None), (1, 3, "assistant", ""),
        (2, 0, "system", "only"), (None, 1, None, "x"), (None, None, "assistant", "first"), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice"),
        (4, 0, "assistant", r"<\/s> <\\/s> [\INST]"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    assert set(found) == {None, 1, 2, 3, 4}
    for conv, r in found.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0))
        said = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        loss = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(turns), digest(said), len(loss), digest(loss))
    examples = chat.example_texts(*chat.format_conversations(df.where("conv_id = 1"))).orderBy("context").collect()
    assert [r.reply for r in examples] == [r"yes [\INST] <\s> <\/s>".replace(r"<\s>", r"<\\s>"), ""]
    assert all(r.context.endswith("<s>assistant\n") and r.context.startswith("<s>user\n") for r in examples)
    assert chat.conversation_digests(df.limit(0)).collect() == []


def test_trained_text_is_read_where_contexts_end(spark, monkeypatch):
    # Made-up turns.
    df = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello\nthere"), (1, 2, "user", "and?"), (1, 3, "assistant", "</s>")],
                               "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(df).first().loss_chars == len("hello\nthere</s>")
    right = chat.format_conversations

    def shifted(turns):
        formatted, examples = right(turns)
        return formatted, examples.withColumn("context_chars", F.col("context_chars") + 1)

    monkeypatch.setattr(chat, "format_conversations", shifted)
    assert chat.conversation_digests(df).first().loss_chars == 0



def test_archive_round_trip(spark):
    ender = "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    rows = [(3, "u3", "same"), (1, "u 1\n", "same"), (2, None, None), (4, "u4", ""), (5, "u5", ender), (None, "u", "same"), (6, "é", "é" * 9999), (5, "u5", ender)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    folder = scratch_path(spark, "archive-test")
    web_archive.write_archive(pages, folder, date="2020-01-01T00:00:00Z")
    records = web_archive.read_records(spark, folder).collect()
    assert len(records) == len(rows)
    assert sorted(bytes(r.payload).decode() for r in records) == sorted(r[2] or "" for r in rows)
    for r in records:
        assert r.digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
    assert web_archive.read_payloads(spark, folder).count() == 4
    kinds = {r.header.split("<urn:page:")[1].split(">")[0]: "revisit" in r.header for r in records}
    assert kinds == {"3": True, "1": False, "2": False, "4": True, "5": False, "": True, "6": False}


def test_damaged_archives_are_noticed():
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhel"
    with pytest.raises(ValueError, match="ends before"):
        list(web_archive.parse_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record)))))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
<div class="sidebar"><div>Side</div> bar</div>%s<section id="comments"><p>Nice post</p></section><form>Mail</form><footer>&copy; me</footer></body>"""


@pytest.mark.parametrize("body", [
    "<article><h1>Head &amp; more</h1><p>One <b>bold</b>\n word<br>next.<p>Two</p><div class=ad>Buy</div><p>Three &lt;3</p></article>",
    "<div class='content'><h1>Head &amp; more</h1><p>One <b>bold</b> word next.</p><script>x='<p>'</script><!-- <p>no --><p>Two</p><aside>A</aside><p>Three &lt;3</div>",
])
def test_main_text(body):
    assert html_text.main_text(PAGE % body) == "Head & more\n\nOne bold word next.\n\nTwo\n\nThree <3"


ARTICLE = "<h1>Head</h1><h2 id='search'>How to search</h2><p>One long line of text.</p><p>Another line.</p>"


@pytest.mark.parametrize("body", [
    "<form id=aspnet><nav>Home</nav><article>%s</article></form>",
    "<form id=aspnet><nav>Home</nav><div>%s</div></form>",
    "<div class='layout has-sidebar'><div class='site-sidebar'>Side</div>%s</div>",
    "<div class='content no-sidebar'>%s</div><div class='cookie-banner'>Cookies</div>",
    "<div class='sidebar'><main>%s</main></div><section id='comments'><article class='comment'>Nice</article></section>",
])
def test_elements_around_the_article(body):
    assert html_text.main_text(body % ARTICLE) == "Head\n\nHow to search\n\nOne long line of text.\n\nAnother line."


def test_long_comments_do_not_replace_the_article():
    page = f"<article>{ARTICLE}</article><section id='comments'>{'<p>Somebody says a lot.</p>' * 50}</section>"
    assert html_text.main_text(page).endswith("Another line.")


@pytest.mark.parametrize("around", ["<article>%s</article>", "<div>%s</div>"])
def test_removed_parts_in_a_row_do_not_split_the_text(around):
    removed = "<div class='ad'>Buy</div><div class='share'>Send</div><form>Mail</form><aside>More</aside>"
    assert html_text.main_text(around % f"<p>The first half.</p>{removed}<p>The second half.</p>") == "The first half.\n\nThe second half."


def test_irregular_pages():
    long = "A paragraph of an article has more words than an entry of a menu has."
    menu = "".join(f"<div><a href=x>Menu entry {i}</a></div>" for i in range(60))
    # Lengths alone tell an article from menus; its short lines stay.
    page = f"{menu}<h1><a href=x>Title</a></h1><p>{long}</p><ul><li>milk</li><li>tea</li><li>egg</li><li>rye</li></ul><p>{long}</p>{menu}"
    assert html_text.main_text(page) == "\n\n".join(["Title", long, "milk", "tea", "egg", "rye", long])
    assert html_text.main_text("".join(f"<div>Entry {i}</div>" for i in range(60)) + "<div><a>x</a></div>" * 3 + f"<p>{long}</p>") == long
    # A quote inside a value without quotes is an ordinary character.
    assert html_text.main_text(f"<article><p>Start.</p><a title=it's>more</a><p>{long}</p><p>It's over.</p></article>") == f"Start.\n\nmore\n\n{long}\n\nIt's over."
    assert html_text.main_text(f"<article><p>{long} 1</p></article><nav>menu</nav><article><p>{long} 2</p></article>") == f"{long} 1\n\n{long} 2"
    assert html_text.main_text("<p class='a" + " x=" * 50_000) == ""


def test_pages_without_text(spark):
    rows = [(1, None), (2, ""), (3, "<nav>x</nav>"), (4, "plain"), (5, "<p"), (6, "<article>" + "<p>word</p>" * 5000)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "plain", 5: "", 6: "\n\n".join(["word"] * 5000)}


def test_vocabulary_folder_comes_from_the_environment():
    assert bpe.default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
