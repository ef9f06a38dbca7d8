"""Main text of pages made up for the tests."""

from freespace.llm.pages import article_text, extract_articles, url_host


def page(k: int, site: str = "news") -> str:
    return (
        f"<html><head><title>T{k}</title><script>if (a < b) '</p>'</script></head><body><header>News {k}</header>"
        f"<nav><ul><li><a href=x>menu {k}</a></ul></nav><div class='ad banner'>Buy {k}</div>"
        f"<div class=story><p>Advance notice<p>Story &amp; text {k}\n  goes <b>o</b>n.<br><p>End {k * k}</div>"
        f"<div id='comments'><p>First {k}!</div><form>Mail <input></form><footer>&copy; {site} {k}</footer>"
    )


def test_template_texts_go_and_slots_stay(spark):
    rows = [(k, f"https://News.example.org:80/{k}", page(k)) for k in range(30)]
    rows += [(100, "http://one.example.org/", "<article><h1>A</h1><p>b&nbsp;c</article><aside>x</aside>"), (101, None, "plain"), (102, "odd", None), (103, "http://news.example.org", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as host", "'y' as article")
    found = {r.page_id: r.article for r in extract_articles(df).collect()}
    assert all(found[k] == f"Story & text {k} goes on. End {k * k}" for k in range(30))
    assert (found[100], found[101], found[102], found[103]) == ("A b c", "plain", "", "")
    assert extract_articles(df.limit(0)).count() == 0


def test_broken_markup():
    assert article_text("<body><article><p>a<b>b<p>c <!-- x") == "ab c"
    assert article_text("<p>1 < 2</p><div") == "1 < 2"
    assert article_text("<p title='a>b'>x</p>" * 3) == "x x x"


def test_hosts(spark):
    urls = spark.createDataFrame([("HTTP://u@A.org:8/x",), ("a.org",), (None,)], "url string")
    assert [r[0] for r in urls.select(url_host(urls.url)).collect()] == ["a.org", None, None]


def articles(spark, pages: list[str]) -> list[str]:
    df = spark.createDataFrame([(k, f"http://a.org/?session={k}", p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.article for r in extract_articles(df).orderBy("page_id").collect()]


def test_names_never_remove_the_main_slot(spark):
    for wrap in ("elementor-widget-text-editor", "content-sidebar-wrap", "post social"):
        for outer in ("article", "div"):
            inner = [f"<p>Story {k} " + f"told {k} " * 60 for k in range(12)]
            pages = [f"<body><nav>Menu</nav><{outer}><div class='{wrap}'>{p}</div><div class=related>More {k}</div></{outer}><footer>End" for k, p in enumerate(inner)]
            want = [" ".join(p[3:].split()) for p in inner]
            assert articles(spark, pages) == want
            assert article_text(pages[0]) == want[0]


def test_the_slot_outweighs_a_marked_teaser(spark):
    pages = [f"<body><article>Teaser {k}</article><div class=story>" + f"Story {k} " * 60 + "</div>" for k in range(12)]
    assert articles(spark, pages) == [" ".join([f"Story {k}"] * 60) for k in range(12)]


def test_copies_are_no_template(spark):
    copies = [f"<body><nav>Visit {k}</nav><a href='?session={k}'></a><div class=story><table><td>One story</table><p>Its end</div>" for k in range(12)]
    others = [f"<body><nav>Visit</nav><div class=story><p>Other {k}</div>" for k in range(12)]
    assert articles(spark, copies) == ["One story Its end"] * 12
    assert articles(spark, copies + others) == ["One story Its end"] * 12 + [f"Other {k}" for k in range(12)]


def test_small_hosts_have_templates(spark):
    pages = [f"<body><div class=x><p>Fixed words<p>Story {k}</div>" for k in range(12)]
    for n in (2, 3, 9, 12):
        assert articles(spark, pages[:n]) == [f"Story {k}" for k in range(n)]


def test_versions_of_one_story_stay_whole(spark):
    sentences = [f"Sentence {n} of the story that all versions tell." for n in range(8)]
    for n in (2, 3, 10, 30):
        told = [[*sentences[:5], f"Only version {k} says this.", *sentences[5:]] for k in range(n)]
        for wrap in ("article", "div"):
            pages = [f"<body><nav><a>Home</a> Menu</nav><div>Welcome to our site</div><{wrap} class=story><p>" + "<p>".join(t) + f"</{wrap}><footer>All rights reserved" for t in told]
            assert articles(spark, pages) == [" ".join(t) for t in told]


def test_sentences_shared_by_articles_stay(spark):
    for n in (2, 3, 10, 30):
        told = [[f"Story {k} begins here.", "More was not known at first.", f"Later, {k} was known.", f"Story {k} ends."] for k in range(n)]
        pages = ["<body><nav>Menu</nav><div class=story><p>" + "<p>".join(t) + "</div><footer>End" for t in told]
        assert articles(spark, pages) == [" ".join(t) for t in told]
