"""Operators over pages and conversations, on small rows made up for each case."""

import re
import time

from sparkwell.llm import conversations, main_text, url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("a.example.org", "/", "block"), ("com", "/de/", "block")]
URLS = ["http://x.example.org/es/1", "https://Example.ORG/en/12?q#f", "http://example.org", "http://a.example.org/es/",
        "http://notexample.org/es/", "ftp://com/de/", "http://b.com/fr/?x", "no scheme", "", None, "x://y://z/", "http:///p",
        "http://org/", "http://example.org-x.net/es/", "http://example.org/es/", "http://example.org/es/"]


def test_url_rules_equal_a_plain_search(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 40)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == len(URLS) * 40
    for row in found:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.rule for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {None}


def test_main_text_leaves_out_what_surrounds_the_article():
    story = "A long first paragraph, with commas, and words. " * 5
    page = f"""<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many, of them.</div>
      <div id=content><h1>Title &amp; more</h1><p>{story}<p>Second<br>line&nbsp;<b>bold</b> text.
      <div class=ad>Buy, buy, buy</div><ul><li>one<li>two</ul><form>Name <input></form></div>
      <aside>Aside</aside><div class="comments"><p>{story}</p></div><footer>Foot</footer>"""
    assert main_text.article_text(page) == "\n\n".join(
        ["Title & more", story.strip(), "Second line bold text.", "one", "two"])


def test_wrappers_named_after_their_parts_keep_the_article():
    story = "A long first paragraph, with commas, and words. " * 5
    replies = f"<div class=comments><article><p>{story}</p></article></div>"
    for start, end in (("<div class='site has-sidebar'>", "</div>"), ("<div id=content class=no-comments>", "</div>"),
                       ("<form action=/page>", "</form>")):
        for body in (f"<p>{story}</p>", f"<article><p>{story}</p></article>", f"<main><p>{story}</p>{replies}</main>"):
            page = f"<body>{start}{body}<div class=sidebar><p>Other stories</p></div>{end}</body>"
            assert main_text.article_text(page) == story.strip()


def test_short_parts_of_an_article_stay():
    story = "A long first paragraph, with commas, and words. " * 5
    page = f"""<body><div>{f'<p>{story}</p>' * 20}</div><ul><li>one<li>two</ul>Loose <b>words</b> here.
      <table><tr><td>cell</table><div><a href=/1>Other</a> <a href=/2>stories</a></div>
      <div class=related><p>More stories</p></div><div><p>A short closing paragraph.</p></div></body>"""
    assert main_text.article_text(page).split("\n\n") == [
        *[story.strip()] * 20, "one", "two", "Loose words here.", "cell", "A short closing paragraph."]


def test_broken_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plain words", "x"), (4, "<p>open", "x"),
                                   (5, "<div>" * 5000 + "deep" + "</div>" * 5000, "x"), (5, "</p></div>", "x")],
                                  "page_id long, html string, text string")
    found = {(r.page_id, r.text, r.n_chars) for r in main_text.extract(pages).collect()}
    assert found == {(1, "", 0), (2, "", 0), (3, "plain words", 11), (4, "open", 4), (5, "deep", 4), (5, "", 0)}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Made-up chat turns.
    chat = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    rows = [(conv, i, *turn) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, turn in enumerate(chat[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (2, 0, "user", "hi"), (None, 0, "user", "alone"), (6, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversations.render(turns).collect()}
    assert set(found) == {2, 5, None, 6}
    assert found[2].text == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n<|assistant|>\n"
    assert (found[2].n_turns, found[2].n_copies, found[6].text) == (4, 2, "<|unknown|>\n")
    assert conversations.render(turns.limit(0)).count() == 0


PARAGRAPH = "A paragraph, made up for the test, with commas. " * 5


def test_main_text_of_broken_pages():
    text = PARAGRAPH.strip()
    for page in (f"<p>{PARAGRAPH}<![if x[ y ]]><p>{PARAGRAPH}", f"<p>{PARAGRAPH}<p>{PARAGRAPH}<![ y",
                 f"<p>{PARAGRAPH}<p>{PARAGRAPH}<a href='x", f"<p>{PARAGRAPH}<!-- a > b --><p>{PARAGRAPH}<!-- c > d"):
        assert main_text.article_text(page) == f"{text}\n\n{text}"
    for broken in ("<a ", "<font>x</i>", "<!-- x>", "<![x", "<div>", "</"):
        began = time.monotonic()
        main_text.article_text(broken * (500_000 // len(broken)))
        assert time.monotonic() - began < 30, broken


def test_main_text_keeps_all_articles_and_outer_parts():
    text = PARAGRAPH.strip()
    two = f"<body><main><article><p>{PARAGRAPH}</article><article><p>{PARAGRAPH * 2}</article></main></body>"
    assert main_text.article_text(two) == f"{text}\n\n{(PARAGRAPH * 2).strip()}"
    outer = f"<body><div><div><p>{PARAGRAPH}<p>{PARAGRAPH}</div></div><div><p>{PARAGRAPH}</div><div>A tag line</div></body>"
    assert main_text.article_text(outer) == "\n\n".join([text] * 3)


def test_a_named_conversation_stays_before_an_unnamed_one(spark):
    # Made-up chats: the same single turn with and without a conversation id.
    turns = spark.createDataFrame([(None, 0, "user", "hi"), (7, 0, "user", "hi"), (9, 0, "user", "hi")],
                                  "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.n_copies) for r in conversations.render(turns).collect()] == [(7, 3)]
