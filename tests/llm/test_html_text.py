from metriclake.llm.html_text import extract_main_text, main_text

# Invented pages.
ARTICLE = "<h1>A title</h1><p>First  paragraph,\nwith <b>bold</b> words &amp; signs.<p>Second paragraph, long enough to matter.</p>"
TEXT = "A title\nFirst paragraph, with bold words & signs.\nSecond paragraph, long enough to matter."


def test_keeps_the_article_and_nothing_else():
    page = f"""<!doctype html><html><head><title>Not this</title><style>p>a{{}}</style></head><body>
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
    <div class="cookie-notice">We use cookies and want you to read this long notice about them first.</div>
    <main><article>{ARTICLE}</article>
    <section id="comments"><p>A reader's comment that is longer than any paragraph of the whole article above it.</p></section>
    </main><aside>More</aside><form><label>Name</label><input></form>
    <script>if (a < b) document.write("<p>not text</p>")</script><!-- <p>nor this</p> --><footer>&copy; Someone</footer></body></html>"""
    assert main_text(page) == TEXT


def test_finds_the_article_by_density_without_semantic_elements():
    links = "".join(f'<div><a href="/{i}">Link {i}</a></div>' for i in range(20))
    words = "plain words of a story that goes on for a while. " * 5
    page = f"<html><body><div>{links}</div><div><div>{'<p>' + words + '</p>'}<p>{words}</p><p>Short.</p></div></div></body>"
    assert main_text(page) == "\n".join([words.strip(), words.strip(), "Short."])


def test_wrappers_named_after_what_stands_beside_the_article():
    story = "<div>" + "<p>Plain words of a story that goes on for a while.</p>" * 5 + "</div>"
    text = "\n".join(["Plain words of a story that goes on for a while."] * 5)
    beside = '<div class="sidebar"><p>Something else to read.</p></div>'
    for opened in ('div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div id="no-comments"', 'form action="/"'):
        for inner in (story, f"<article>{story}</article>", f"<main>{story}</main>"):
            closed = opened.split()[0]
            assert main_text(f"<body><nav><a>Menu</a></nav><{opened}>{beside}{inner}</{closed}><footer>Someone</footer>") == text
            assert main_text(f"<body><main><{opened}>{inner}{beside}</{closed}></main>") == text
    comments = f'<section id="comments"><article>{"<p>A long comment of a reader.</p>" * 50}</article></section>'
    assert main_text(f"<article>{story}</article>{comments}") == main_text(f"{story}{comments}") == text
    notice = f'<div class="cookie-notice">{"<p>A long notice.</p>" * 50}</div>'
    assert main_text(f"{notice}<article>{story}</article>") == text


def test_keeps_sparse_parts_of_the_article():
    sections = [["x" * 500] * 10, ["y" * 250] * 5, ["z" * 250] * 5]
    body = "".join("<section>" + "".join(f"<p>{p}</p>" for p in section) + "</section>" for section in sections)
    title = "A title of the article that stands in a header of its own"
    text = "\n".join([title, *(p for section in sections for p in section)])
    share = '<div class="share"><p>Tell your friends about it.</p></div>'
    for opened in ("article", "main", 'div class="entry-content"', 'div role="main"'):
        head = f"<div><h1>{title}</h1></div>" if opened.startswith("div") else f"<header><h1>{title}</h1></header>"
        page = f"<body><nav><a>Menu</a></nav><{opened}>{head}{body}{share}</{opened.split()[0]}><footer>Someone</footer>"
        assert main_text(page) == text


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == main_text("<p>  </p>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<article><p>one<div>two</article") == "one\ntwo"
    assert main_text('<p>one</p><a href="unfinished') == "one"
    assert main_text("<title>t</title><p>no head or body tag") == "no head or body tag"
    assert main_text("<p>a" * 20000).count("\n") == 19999
    assert main_text("<div>" * 5000 + "deep").endswith("deep")


def test_rows(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", 0), (1, "u", None, 0), (None, None, "<p>é</p>", 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((tuple(r) for r in extract_main_text(df).collect()), key=repr)
    assert got == sorted([(1, "u", TEXT, len(TEXT)), (1, "u", "", 0), (None, None, "é", 1)], key=repr)
    assert extract_main_text(df.limit(0)).count() == 0


def test_article_text_behind_odd_attributes_stays():
    words = "<p>Plain words of a story that goes on for a while.</p>" * 5
    text = "\n".join(["Plain words of a story that goes on for a while."] * 5)
    odd = [
        ('<p class="a"">Kept</p>', "Kept"), ("<p data-x=it's>Kept</p>", "Kept"), ('<h2 id="related-work">Kept</h2>', "Kept"),
        ('<h2 id="search">Kept</h2>', "Kept"), ('<section id="search-algorithms"><p>Kept</p></section>', "Kept"),
        ('<p class="mt-4 hidden lg:block">Kept</p>', "Kept"), ("<p>a&<i>copy</i></p>", "a&copy"), ('<p title="a>b">Kept</p>', "Kept"),
        ('<p data-id="search">Kept</p>', "Kept"), ("<p hidden>Gone</p>", None), ('<p class=x hidden="">Gone</p>', None),
        ('<div id="related-posts"><p>Gone</p></div>', None), ('<div style="display: none">Gone</div>', None), ('<div class="share-bar">Gone</div>', None),
    ]
    for part, kept in odd:
        page = f"<body><nav><a>Menu</a></nav><article>{words}{part}{words}</article><footer>Someone</footer>"
        assert main_text(page) == "\n".join([text, kept, text] if kept else [text, text]), part
