import re

from metriclake.llm.url_filter import Rule, WildcardAutomaton, filter_urls

RULES = (
    Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"), Rule("com/de/", "block"),
)


def test_automaton_agrees_with_regular_expressions():
    patterns = ["*a*", "**b/**", "a*c", "**", "x", "*.org/**", "a**b" * 3 + "ab" * 60, "**/c"]
    strings = [b"", b"a", b"/", b"x", b"aac", b"a/c", b"ab/", b"q.org/x/y", b"q/z.org/", b"a/" * 70 + b"b", b"ab" * 30, "é/c".encode()]
    expected = [
        [bool(re.fullmatch(re.escape(p.encode()).replace(rb"\*\*", b".*").replace(rb"\*", b"[^/]*"), s, re.S)) for p in patterns]
        for s in strings
    ]
    assert WildcardAutomaton(patterns).matches(strings).tolist() == expected


def test_rules_and_patterns(spark):
    urls = {
        "https://Example.ORG/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.example.org/es/": ("a.example.org", "/es/", "example.org/es/", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://casino.net": ("casino.net", "", None, "block"),
        "http://b.org": ("b.org", "", None, "allow"),
        "http://b.net/x.org/": ("b.net", "/x.org/", None, "allow"),
        "http://b.com/de/casino": ("b.com", "/de/casino", "com/de/", "block"),
        "http://b.com#/de/": ("b.com", "", None, "allow"),
        "x://y://z": ("y:", "//z", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://b.net/" + "p" * 20000: ("b.net", "/" + "p" * 20000, None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in filter_urls(df, RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert filter_urls(df.limit(0), RULES).count() == 0
