"""Page texts and conversations, by exact expected texts and round trips."""

from __future__ import annotations

from labledger.llm import chat, extraction

# Pages made up for the test, with parts beside the article of many kinds.
PAGE = """<!doctype html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Title {0}</h1></header><p>First &amp; <b>bo</b>ld
 text {0}<br>line<p>Second&nbsp;{0}<aside>Related</aside><form>Mail <input></form>
<section class="comments"><p>Nice!</p></section></article><footer>&copy; Site</footer></body></html>"""
PLAIN = "<body><div>Welcome to the site</div><div>Story {0} is about {0}</div><div>All rights reserved</div></body>"


def test_articles(spark):
    rows = [(k, f"http://a.example/{k}", PAGE.format(k)) for k in range(6)]
    rows += [(10 + k, f"https://B.example/{k}", PLAIN.format(k)) for k in range(6)]
    rows += [(20, None, None), (21, "no url", ""), (22, "http://c.example", "just < text &lt;"), (23, "http://d.example", "<p>cut <b")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in extraction.extract_text(pages).collect()}
    assert all(got[k] == f"Title {k} First & bold text {k} line Second {k}" for k in range(6))
    assert [got[10 + k] for k in range(6)].count("Welcome to the site") == 0
    assert all(f"Story {k} is about {k}" in got[10 + k] for k in range(6))
    assert (got[20], got[21], got[22]) == ("", "", "just < text <") and got[23].startswith("cut")
    assert extraction.extract_text(pages.where("page_id < 0")).count() == 0


def test_what_varies_is_content_and_what_repeats_is_not(spark):
    # Pages made up for the test.
    bodies = {
        "notice": ("<article><p>Story {0}</p>" + "<p>More {0}</p>" * 2 + "<p>Reprints need our consent</p></article>",
                   "Story {0} More {0} More {0}"),
        "names": ('<div class="with-sidebar"><article class="post comments-open" style="overflow:hidden" aria-hidden="false">'
                  "Story {0}</article></div><p hidden>Draft {0}</p>", "Story {0}"),
        "siblings": ("<article>First {0}</article><article>Second {0}</article>", "First {0} Second {0}"),
        "unmarked": ("<article>Lead {0}</article><div>The long story {0} goes on</div>", "Lead {0} The long story {0} goes on"),
        "misnamed": ('<div class="widget"><p>The long story {0}</p></div><p>By {0}</p>', "The long story {0} By {0}"),
    }
    rows = [(f"{name} {k}", f"http://{name}.example/{k}", f"<body>{page.format(k)}</body>")
            for name, (page, _) in bodies.items() for k in range(6)]
    got = extraction.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        f"{name} {k}": text.format(k) for name, (_, text) in bodies.items() for k in range(6)}


def test_conversations_survive_packing(spark):
    # Turns made up for the test, with control strings of this and other templates.
    first = ("system", "Be <|end|> brief </s> [INST] <\\|turn|>")
    chats = {k: [first, ("user", f"q{k % 5}"), ("assistant", f"<|body|>é{k % 7}")] for k in range(60)}
    chats |= {100: [first], 101: [("", ""), ("assistant", "")], 102: chats[3]}
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for limit in (50, 10_000):
        packs = chat.pack_conversations(turns.repartition(3), max_tokens=limit)
        got = {r["conv_id"]: r for r in chat.unpack_conversations(packs).collect()}
        assert {c: [tuple(t) for t in r["turns"]] for c, r in got.items()} == chats
        assert all(r["learned"] == [x for role, x in chats[c] if role == "assistant"] for c, r in got.items())
    # A shared turn is there once, and positions go on from the turns before.
    pack = packs.orderBy("tokens").collect()
    assert sum(len(p["nodes"]) for p in pack) < len(rows) / 1.5
    for p in pack:
        for node in p["nodes"]:
            assert p["positions"][node["start"]] == sum(s["end"] - s["start"] for s in node["attends"])
    assert chat.unescape(chat.escape(first[1])) == first[1] and "</s>" not in chat.escape(first[1])
