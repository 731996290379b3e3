"""Main text of made-up pages from several templates."""

import time

from textloom.llm import webtext

ARTICLE = "<html><head><title>T{0}</title><style>p{{}}</style></head><body><nav><ul><li>Home</ul></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title {0} &amp; more</h1><p><b>First\n  line {0}<br>goes on<p>Second {0}</p></article><aside>Most read</aside><section class='comments'><p>Nonsense {0}</p></section><footer>Imprint</footer></body></html>"
PLAIN = "<html><body><div id=menu><a>Home</a></div><div class='post-{0}'><p>Long text number {0} with many words</p><div>Inner {0}</div></div><div>Tag</div><form><p>Search</p></form><script>if (a < b) x('</p>')</script></body>"


def test_text_of_two_templates_and_odd_pages(spark):
    pages = [(i, f"https://News.example:80/{i}", ARTICLE.format(i)) for i in range(30)]
    pages += [(100 + i, f"http://blog.example/{i}?q", PLAIN.format(i)) for i in range(30)]
    pages += [(200, None, None), (201, "", ""), (202, "bad url", "just text &lt;b&gt;"), (203, "http://one.example", ARTICLE.format(9)), (204, "http://news.example/x", "<p>No template<nav>menu</nav>")]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, slot string")
    got = {r.page_id: r.text for r in webtext.extract_main_text(df).collect()}
    assert len(got) == len(pages)
    assert got[3] == "Title 3 & more\n\nFirst line 3 goes on\n\nSecond 3" and got[203] == got[3].replace("3", "9")
    assert got[105] == "Long text number 5 with many words\n\nInner 5"
    assert got[200] == got[201] == "" and got[202] == "just text <b>" and got[204] == "No template"
    assert webtext.extract_main_text(df.limit(0)).count() == 0


def texts_of(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.text for r in webtext.extract_main_text(df).collect()}


def test_an_article_stays_whole(spark):
    long = "many words of the article " * 9
    inner = "<body><div>Masthead</div><article><header><h1>Title {0}</h1></header><p>Lead {0}</p><div class=content>" + long + "{0}</div></article></body>"
    parts = "<body><article><section class=intro>Intro {0}</section><section class=long>" + long + "{0}</section><section class=note>Note</section></article></body>"
    single = "<body><div class=post><p>Short text</p><ul><li>" + long + "</ul><p>End</p></div></body>"
    pages = [(i, "http://inner.example", inner.format(i)) for i in range(9)] + [(10 + i, "http://parts.example", parts.format(i)) for i in range(9)]
    got = texts_of(spark, [*pages, (20, "http://single.example", single)])
    assert got[4] == f"Title 4\n\nLead 4\n\n{long}4"
    assert got[14] == f"Intro 4\n\n{long}4\n\nNote"
    assert got[20] == f"Short text\n\n{long.strip()}\n\nEnd"


def test_names_of_the_layout_do_not_empty_a_page(spark):
    layouts = [
        "<body class=right-sidebar><p>Text {0}</p></body>",
        "<body><main class=with-sidebar><p>Text {0}</p></main></body>",
        "<body><article class='post has-comments'><p>Text {0}</p></article></body>",
        "<body><div id=search-results><p>Text {0}</p><div class=share>Tell</div></div></body>",
        "<body><form id=page><p>Text {0}</p></form></body>",
    ]
    got = texts_of(spark, [(10 * k + i, f"http://host{k}.example", page.format(i)) for k, page in enumerate(layouts) for i in range(5)])
    assert got == {10 * k + i: f"Text {i}" for k in range(len(layouts)) for i in range(5)}


def test_comments_longer_than_one_text_stay_out(spark):
    page = "<body><div class=post>A text with some words {0}</div><div class=comments>{1}</div></body>"
    got = texts_of(spark, [(i, "http://talk.example", page.format(i, "Nonsense " * (9 if i == 3 else 1))) for i in range(9)])
    assert got[3] == "A text with some words 3"


def test_two_templates_on_one_host(spark):
    news = "<body><div class=masthead>The Example</div><div class=story><h1>News {0}</h1><p>Text {0}</p></div><div class=most-read>One, two</div></body>"
    shop = "<body><div class=top>Shop</div><div class=item>Item {0}</div><div class=price>Price {0}</div><div class=author>By us</div></body>"
    got = texts_of(spark, [(i, "http://both.example", (news if i % 5 < 3 else shop).format(i)) for i in range(50)])
    assert got == {i: f"News {i}\n\nText {i}" if i % 5 < 3 else f"Item {i}\n\nPrice {i}" for i in range(50)}


def test_comments_longer_than_the_article_stay_out_on_every_page(spark):
    page = "<body><div class=post><h1>Title {0}</h1><p>Short text {0}</p></div><section class=comments>" + "<p>Nonsense {0} by a reader</p>" * 9 + "</section></body>"
    assert texts_of(spark, [(i, "http://talk.example", page.format(i)) for i in range(20)]) == {i: f"Title {i}\n\nShort text {i}" for i in range(20)}


def test_a_box_in_every_article_goes(spark):
    page = "<body><article><h1>Title {0}</h1><p>First {0}</p><div class=letter>Get our letter every day</div><p>Last {0}</p></article></body>"
    for n in (2, 20):
        assert texts_of(spark, [(i, "http://box.example", page.format(i)) for i in range(n)]) == {i: f"Title {i}\n\nFirst {i}\n\nLast {i}" for i in range(n)}


def test_links_to_other_stories_go_under_any_name(spark):
    links = "<div class=xyz><ul><li><a href=/1>Story {0} of the day</a><li><a href=/2>Another {0}</a></ul></div>"
    inside = "<body><article><p>A text {0} with <a href=/>a link</a> in it</p>" + links + "</article></body>"
    beside = "<body><div class=post><p>A text {0} with <a href=/>a link</a> in it, and with some more words</p></div>" + links + "</body>"
    got = texts_of(spark, [(i, "http://in.example", inside.format(i)) for i in range(9)] + [(20 + i, "http://by.example", beside.format(i)) for i in range(9)])
    assert got[3] == "A text 3 with a link in it" and got[23] == "A text 3 with a link in it, and with some more words"


def test_an_article_on_every_page_of_a_host_stays(spark):
    text = "The agency reports the same to all. " * 5
    page = "<body><div>Masthead</div><article><h1>News</h1><p>" + text + "</p></article><div class=note>Side note {0}</div></body>"
    plain = "<body><div>Masthead</div><div class=story>" + text + "</div><div class=note>{0}</div></body>"
    got = texts_of(spark, [(i, "http://agency.example", page.format(i)) for i in range(8)] + [(20 + i, "http://plain.example", plain.format(i)) for i in range(8)])
    assert all(got[i] == f"News\n\n{text.strip()}" and text.strip() in got[20 + i] for i in range(8))


def test_fixed_texts_between_the_paragraphs_of_a_plain_page(spark):
    page = "<body><p>Welcome to us</p><p>Story {0} of many words</p><p>All rights reserved</p></body>"
    got = texts_of(spark, [(i, "http://flat.example", page.format("long " * (i + 2))) for i in range(3, 9)])
    assert got[4] == f"Story {'long ' * 6}of many words".replace("  ", " ")


def test_pages_with_many_unclosed_elements():
    started = time.monotonic()
    page = webtext._Page("<article>" + "<div class=note>x " * 50_000 + "</section>" * 50_000 + "end")
    assert len(page.blocks) == 50_001 and max(len(path) for path, _ in page.blocks) < 5000
    assert time.monotonic() - started < 20
