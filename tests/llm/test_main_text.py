import html
import re

from lakehold.llm import jobs, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body class="page-{n}"><nav><ul><li><a href="/a">Menu {n}</a></li></ul></nav><!-- <p>gone</p> --><div class="ad">Buy {n}</div>
<div id=content class='post post-{n}'><h1>Title&nbsp;{n}</h1><p><b>First   line<br>goes on.<p>{body}</p>
<div class="share">Share this</div><ul><li>One</li><li>Two</li></ul><div class="user-comments"><p>Nice {body}</p></div></div>
<aside>More {n}</aside><footer>&copy; us</footer></body></html>"""


def test_pages_give_their_article(spark, small_dir):
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    rows = jobs.extract_page_texts(spark, small_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(r"<article>(.*)</article>", pages[row["page_id"]]["html"], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article))
        assert row["text"] == "\n".join(filter(None, blocks))
        assert (row["url"], row["n_chars"]) == (pages[row["page_id"]]["url"], len(row["text"]))


def test_neighbours_decide_where_a_page_is_cut(spark):
    bodies = ["Long enough to be the main text, says nobody. " * 5] * 6 + ["1 &lt; 2"]
    rows = [(i, f"https://a.org/{i}", PAGE.format(n=i, body=body), "x") for i, body in enumerate(bodies)]
    rows += [(7, None, None, "x"), (8, "https://a.org/8", "", "x"), (9, "https://b.org/", "just <i>te</i>xt &amp; <p>more", "x"), (9, "https://b.org/", "<p", "x")]
    rows += [(10, "https://b.org/1", "<div>" * 3000 + "deep" + "<p>x " * 3000, "x"), (11, "https://a.org/9", "<nav>only a menu</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = {(r["page_id"], r["text"][:400]) for r in main_text.extract_main_text(pages).collect()}
    for i, body in enumerate(bodies):
        text = f"Title {i}\nFirst line goes on.\n{html.unescape(body).strip()}\nOne\nTwo"
        assert (i, text[:400]) in got
    assert {(7, ""), (8, ""), (9, "just text &\nmore"), (9, "<p"), (11, "")} <= got
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def main_text_of(page):
    read = main_text.read_page(page)
    path = main_text.best_path(read)
    return None if path is None else main_text.text_at(read, path)


def test_headings_and_leads_outside_the_inner_container_are_kept(spark):
    long = "A sentence of the article that goes on for a while. " * 9
    inner = f'<div class="content"><p>{long}</p></div>'
    menu = '<div class="top"><a href="/">Home</a> &nbsp;| <a href="/b">News</a></div>'
    page = f"<body>{menu}<article><h1>Title</h1><p>The lead.</p>{inner}</article><footer>Us</footer></body>"
    whole = f"Title\nThe lead.\n{long.strip()}"
    assert main_text_of(page) == whole
    assert main_text_of(f'<body>{menu}<div><h1><a href="/x">Title</a></h1>{inner}</div></body>') == f"Title\n{long.strip()}"
    plain = f"<body>{menu}<article>{inner}</article></body>"
    rows = [(i, "https://a.org/", page if i < 2 else plain) for i in range(6)]
    rows = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in rows} == {i: whole if i < 2 else long.strip() for i in range(6)}


def test_names_of_layouts_dont_set_the_article_apart():
    long = "A sentence of the article that goes on for a while. " * 9
    inner = f'<h1>Title</h1><p>{long}</p><div class="sidebar">Other things</div><form>Your name</form>'
    for page in (
        f'<body class="has-sidebar">{inner}</body>',
        f'<body><form id="aspnetForm">{inner}</form></body>',
        f'<body><div class="with-header widget">{inner}</div><div class="share">Share</div></body>',
        f'<body><main class="no-comments"><article class="share">{inner}</article></main></body>',
        f'<body>{inner}<div class="comments"><p>{long * 3}</p></div></body>',
    ):
        assert main_text_of(page) == f"Title\n{long.strip()}"


def test_headers_and_names_within_the_article_are_kept(spark):
    long = "A sentence of the article that goes on for a while. " * 9
    text = f"Title\nThe lead.\n{long.strip()}"
    for page in (
        f"<body><header><h1>Site</h1></header><article><header><h1>Title</h1><p>The lead.</p></header><p>{long}</p></article></body>",
        f'<body><div class="post"><div class="post-header"><h1>Title</h1><p>The lead.</p></div><p>{long}</p></div></body>',
        f'<body><div class="site-header">Site</div><div><h1>Title</h1><div class="share-price">The lead.</div><p>{long}</p>'
        '<div class="share-buttons">Share this</div></div></body>',
        f'<body><h1>Title</h1><div class="section-header"><h2>The lead.</h2></div><p>{long}</p></body>',
    ):
        assert main_text_of(page) == text
    assert main_text_of(f"<p>{long}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.").endswith("So x=2.")
    # A layout that only one of a host's many pages has is not cut by that of the others.
    common = f'<body><div class="story"><p>{long}</p></div></body>'
    rare = f'<body><div class="report"><p>The lead.</p><div class="story"><p>{long}</p></div></div></body>'
    rows = [(i, "https://a.org/", common if i else rare) for i in range(80)]
    rows = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["text"] for r in rows if r["page_id"] == 0} == {f"The lead.\n{long.strip()}"}
