"""Main text of made-up pages."""

from storeroom.llm.html import extract_main_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this now, it is very cheap today.</div>
<div id="cookie-notice"><p>We store things on your device.</p></div>
<article><h1>Title &amp; more</h1><p><b>First   line.<br><p>Er.</p><p>Some <i>in</i>line &lt;text&gt; with\n breaks and a <a href="#">link</a>.</p>%s</article>
<section class="comments"><article><p>I read this and liked it a lot, thank you for all the fine words.</p></article></section>
<form><p>Your mail</p><input></form><aside>Also read</aside><footer>&copy; us &middot; all of it</footer>"""


def test_pages(spark):
    long = "<p>" + "very long words " * 20_000 + "</p>"
    rows = [(1, PAGE % "", "x"), (2, None, "x"), (3, "", "x"), (4, PAGE % long, "x"), (5, "<p", "x"), (None, "<nav><a>only</a></nav>", "x")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    main = "Title & more\nFirst line.\nEr.\nSome inline <text> with breaks and a link."
    assert found[1] == main
    assert found[2] == found[3] == found[5] == found[None] == ""
    assert found[4] == main + "\n" + ("very long words " * 20_000).strip()


def test_open_heads_and_marked_wrappers(spark):
    text = "Rain fell on the harbour all morning and the boats stayed in while the crews mended their nets."
    article = f"<article><h1>Rain</h1><p>{text}</p></article>"
    pages = [
        f"<html><head><title>T</title><meta charset='utf-8'><body>{article}",
        f"<head><script>var a;</script>{article}",
        f"<head><title>T</title></head><body class='has-banner cookies'><div class='content-sidebar-wrap'>{article}<div class='sidebar'>Old news</div></div>",
        f"<div class='with-sidebar'>{article}</div>",
        f"<div id='no-comments'>{article}</div>",
    ]
    found = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(len(pages)), f"Rain\n{text}")
    assert [b.text for b in text_blocks("<head><title>T</title> Plain text")] == ["Plain text"]
    assert [b.marked for b in text_blocks("<div class='no-sidebar'><p>a</p><div class='sidebar'>b</div></div>")] == [False, True]


def test_joined_class_names_and_comments_in_plain_lists(spark):
    text = "Rain fell on the harbour all morning and the boats stayed in while the crews mended their nets."
    article = f"<article><h1>Rain</h1><p>{text}</p><ul><li>{text}</li></ul></article>"
    comment = "I read this twice and have to say that my own boat never leaked like that in all these years."
    pages = [
        f"<div class='siteHeader navBar'><p>{comment}</p></div>{article}<div class='siteFooter'><p>{comment}</p></div>",
        f"<div class='noSidebar'>{article}</div><ol><li>{comment}</li><li>Me too.</li><li>{comment} {comment}</li></ol>",
        f"{article}<h3>3 voices</h3><ul><li><p>{comment}</p></li></ul>",
    ]
    found = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(3), f"Rain\n{text}\n{text}")


def test_stray_end_tags_take_no_longer_with_many_open_ones():
    from time import process_time

    page = "<div>" * 40_000 + "</section></b>" * 40_000 + "end"
    begin = process_time()
    assert [b.text for b in text_blocks(page)] == ["end"]
    assert process_time() - begin < 10


def test_every_article_block_is_kept(spark, sf_dir):
    import re
    from html import unescape

    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    for r in extract_main_text(pages).collect():
        article = re.search("<article>(.*?)</article>", r.html, re.S)[1]
        blocks = [re.sub(r"\s+", " ", unescape(re.sub(r"</?(?:b|i|em|a|strong|span)\b[^>]*>", "", b))).strip() for b in re.split(r"</?(?:p|h\d|br|li|ul|div)\b[^>]*>", article)]
        assert r.text == "\n".join(b for b in blocks if b)
