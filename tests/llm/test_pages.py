"""Web page operators on small made-up pages."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pytest

from tallyframe.llm import archives, html, urls

PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header>
<div class="sidebar"><p>side text that is long enough to look like the text of an article, which it isn't at all</p></div>
<article><h1>Head &amp; shoulders</h1><p>One <a href=x>link</a>
 two<p>three &lt;b&gt;<form><p>Name <input name=a></p></form><ul><li>a<li>b</ul>
<section class="comments"><p>I like it</p></section><!-- <p>no</p> --><script>if (a<b) "</p>"</script></article><footer>f</footer></body>"""


def test_main_text(spark):
    pages = [(1, PAGE, "old"), (2, None, "old"), (3, "", None), (4, "<p", None), (5, f"<p>{'word ' * 50_000}</p>", None)]
    got = dict(html.extracted(spark.createDataFrame(pages, "page_id long, html string, text string")).select("page_id", "text").collect())
    assert got == {1: "Head & shoulders\nOne link two\nthree <b>\na\nb", 2: "", 3: "", 4: "", 5: ("word " * 50_000).strip()}


def test_unmarked_page():
    page = f"<div><a href=1>Home</a> <a href=2>About</a></div><h2>The title</h2><div>{'word ' * 60}</div><div>(c) site</div>"
    assert html.main_text(page, html.block_tree()) == "The title\n" + ("word " * 60).strip()


@pytest.mark.parametrize(
    "page",
    [
        '<body class="post has-sidebar search"><article>{}</article></body>',
        '<html class="no-comments widget"><body id=search><main class="related"><article id="notice-12" class="notice">{}</article></main></body>',
        '<div class="widget"><p>Menu</p><div id="search"><article>{}</article><div class="comments"><article><p>I like it</p></article></div></div></div>',
        '<main><div class="social">  <article>{}</article></div></main>',
        '<div class="has-sidebar related-content">{}</div>',
        '<main>{}</main><section class="comments"><article><p>' + "I like it " * 90 + "</p></article></section>",
        '<div>{}</div><div class="sidebar"><article><p>' + "another story " * 9 + "</p></article></div>",
        '<article>{}<article class="comment"><p>I like it</p></article></article>',
    ],
)
def test_wrappers_named_like_furniture_keep_their_article(page):
    text = ("word " * 60).strip()
    found = html.main_text(page.format(f"<p>{text}</p><p>{text}</p>"), html.block_tree())
    assert found.replace("Menu\n", "") == f"{text}\n{text}"


@pytest.mark.parametrize("name", ["comment-section", "user-comments", "article__comments", "comment_thread wide", "comments"])
def test_reader_comments_are_left_out(name):
    story, said = "The river rose again last night and the old bridge was closed. " * 4, "I like what this article says about the bridge. " * 6
    # Made-up page text.
    comments = f'<div class="{name}"><p>{said}</p></div>'
    for page in (f"<article><p>{story}</p></article>{comments}", f"<article><p>{story}</p>{comments}</article>"):
        assert html.main_text(page, html.block_tree()) == story.strip()


@pytest.mark.parametrize("name", ["post comments-open", "has-comments", "comment-status-closed", "commentary"])
def test_names_that_only_mention_comments_keep_the_text(name):
    story = "The river rose again last night and the old bridge was closed. " * 4
    assert html.main_text(f'<div class="{name}"><p>{story}</p></div>', html.block_tree()) == story.strip()


def test_tree_learns_its_table():
    tree = html.block_tree()
    assert all(html.answer(tree, row[:-1]) == row[-1] for row in html.LABELLED_BLOCKS)


def test_packages_give_back_every_page(spark, scratch):
    pages = [(i, f"http://x.test/{i} é\r\n", f"<p>{'same' if i % 3 == 0 else i}</p>" * 50) for i in range(200)]
    pages += [(900, None, None), (901, "u", ""), (None, "v", "no id"), (5, pages[5][1], pages[5][2])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    packages = archives.written(frame, f"file://{scratch}/packages", package_bytes=2_000)
    assert packages.count() > 5
    got = archives.stored_records(spark, packages, f"file://{scratch}/packages").collect()
    last: dict = {}
    for page_id, _, page in pages:
        last[page or ""] = max(last.get(page or "", -1), -1 if page_id is None else page_id)
    want = []
    for page_id, _, page in pages:
        first = page_id is None or last[page or ""] == page_id
        want.append((page_id, len((page or "").encode()), (page or "") if first else None, None if first else last[page or ""]))
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload"], r["refers_to"]) for r in got), key=str) == sorted(want, key=str)


def test_wide_directory(monkeypatch):
    """Limits are lowered so that a small package is written in the ZIP64 form."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a", b"first member")
        package.writestr("b", b"second member")
    data = out.getvalue()
    assert b"PK\x06\x06" in data
    file = pa.BufferReader(data)
    found = archives.members(file)
    assert {n: file.read_at(m.size, m.start) for n, m in found.items()} == {"a": b"first member", "b": b"second member"}


def test_url_rules_and_models(spark):
    rules = [urls.UrlRule("bad", "/", "block"), urls.UrlRule("good.bad", "/en/", "allow"), urls.UrlRule("fine", "/", "allow")]
    rows = [(i, f"http://casino{i}.bad/win") for i in range(60)] + [(100 + i, f"https://library{i}.fine/book") for i in range(60)]
    rows += [(300, "x://A.Good.BAD/en/x?y#z"), (301, "x://good.bad"), (302, None), (303, "no scheme"), (304, "h://casino7.other/win"), (305, "h://library7.other/book")]
    frame = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judged_urls(frame, rules).collect()}
    assert got[300] == ("a.good.bad", "/en/x", "good.bad/en/", "allow")
    assert got[301][:3] == ("good.bad", "", None)
    assert got[302] == ("", "", None, "allow")
    assert got[303][:3] == ("", "", None)
    assert (got[304][3], got[305][3]) == ("block", "allow")
    assert len(got) == len(rows)


def test_url_scores_do_not_depend_on_the_order_of_rows(spark):
    rules = [urls.UrlRule("site.bad", "/", "block"), urls.UrlRule("site.bad", "/en/", "allow"), urls.UrlRule("fine", "/", "allow")]
    # Each pair differs in the case of its path only, and so is ruled both ways.
    rows = [(2 * i + j, f"http://site.bad/{path}/story{chr(97 + i)}") for i in range(20) for j, path in enumerate(("en", "EN"))]
    rows += [(100 + i, f"http://site.bad/win{chr(97 + i)}") for i in range(20)] + [(200 + i, f"http://fine/book{chr(97 + i)}") for i in range(20)]
    scores = []
    for ordered in (rows, rows[::-1]):
        judged = urls.judged_urls(spark.createDataFrame(ordered, "page_id long, url string").coalesce(1), rules)
        scores.append({r["page_id"]: (r["verdict"], round(r["url_score"], 9)) for r in judged.collect()})
    assert scores[0] == scores[1]
