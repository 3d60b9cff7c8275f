# The pages here are made up for the tests.
import random

from quarry.llm import page_text
from tests.llm.rows import collected

MENU = "<ul class='menu'><li><a href='/'>Home</a></li></ul>"


def page(body, extra=""):
    return f"<html><head><title>T</title><script>var a = '</p>';</script></head><body>{MENU}{extra}{body}</body></html>"


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in collected(page_text.extract_main_text(pages))}


def test_marked_article(spark):
    body = """<header>Site</header><article><h1>A &amp; B</h1><p>One\n two<br>three <b>bold</b>.<p>Next
        <div class="ad">Buy</div><form><input>Name</form><section id="comments"><p>First!</p></section></article>
        <aside>More</aside><footer>&copy; X</footer>"""
    assert texts(spark, [(1, "http://a.example/x", page(body))]) == {1: "A & B\n\nOne two three bold.\n\nNext"}


def test_names_never_drop_the_article(spark):
    replies = "<div id='comments'><ol><li><article class='comment'><p>First!</p></article></ol></div>"
    bodies = ["<div class='layout has-sidebar'><article><p>Text.</p></article></div>",
              "<main class='no-sidebar'><p>Text.</p></main>",
              "<article class='post comments-open'><p>Text.</p></article>",
              "<div class='content-sidebar'><div class='widget'><article><p>Text.<div class='ad'>Buy</div></article></div></div>",
              f"<main><article><p>Text.</p></article>{replies}</main>",
              f"<article class='related'><p>Text.</p>{replies}</article>"]
    got = texts(spark, [(i, f"http://a.example/{i}", page(b)) for i, b in enumerate(bodies)])
    assert got == dict.fromkeys(range(len(bodies)), "Text.")


def test_articles_in_other_parts_go_once_the_page_has_its_own(spark):
    own = "<article><p>Text.</p></article>"
    box = lambda name: f"<div class='{name}'><article><p>Something else that is longer.</p></article></div>"
    bodies = [own + box("ad"), box("sidebar") + own, f"<main>{own}{box('related')}</main>", own + box("replies"),
              f"<main><p>Text.</p></main><aside>{own}</aside>", f"<article><p>Text.</p>{box('promo')}</article>",
              f"<div class='widget'>{own}</div><div class='ad'><article>Buy</article></div>"]
    got = texts(spark, [(i, f"http://a.example/{i}", page(b)) for i, b in enumerate(bodies)])
    assert got == dict.fromkeys(range(len(bodies)), "Text.")


def test_lines_shared_with_the_nearest_page_go(spark):
    shared = "<p>We bake since 1901.</p>"
    rows = [(i, f"http://a.example/d{i // 2}/p{i}", page(f"<p>Own text {i}.</p><p>Second {i}.</p><p>Call us</p>", shared))
            for i in range(4)]
    rows.append((9, "http://b.example/", page("<p>Alone.</p>", shared)))
    want = {i: f"Own text {i}.\n\nSecond {i}." for i in range(4)} | {9: "We bake since 1901.\n\nAlone."}
    assert texts(spark, rows) == want


def test_an_article_that_all_pages_share_is_a_part_of_the_site(spark):
    box = "<article><h2>Our shop</h2><p>Open on weekdays.</p></article>"
    own = [f"Page {i} has a long paragraph that no other page has, " + f"and it goes on about {i}, " * 3 for i in range(4)]
    rows = [(i, f"http://a.example/p{i}", page(f"<p>{text}</p>", box)) for i, text in enumerate(own)]
    # An article stays whole if some of it is the page's own, or if no other paragraph is.
    rows += [(8, "http://a.example/p8", page("<article><p>Open on weekdays.</p><p>But not today.</p></article>", "<p>News</p>")),
             (9, "http://a.example/p9", page("<p>Served in 9 ms</p>", box))]
    want = {i: text.strip() for i, text in enumerate(own)}
    want |= {8: "Open on weekdays.\n\nBut not today.", 9: "Our shop\n\nOpen on weekdays."}
    assert texts(spark, rows) == want


def test_copied_pages_keep_their_text(spark):
    rows = [(i, f"http://a.example/p{i}", page("<p>Same.</p><p>Text.</p>")) for i in range(2)]
    assert texts(spark, rows) == {0: "Same.\n\nText.", 1: "Same.\n\nText."}


def test_unmarked_boilerplate_goes_from_short_pages_and_from_copies(spark):
    site = "".join(f"<p>Link {i}</p>" for i in range(30))
    body = lambda i: [f"Paragraph {k} of page {i} says " + f"what only page {i} has to say, " * 4 + "." for k in range(10)]
    # Pages 2 to 5 are copies of one another.
    own = {i: body(2 if 2 <= i <= 5 else i) for i in range(8)}
    rows = [(i, f"http://a.example/p{i}", page("".join(f"<p>{t}</p>" for t in own[i]), site)) for i in own]
    assert texts(spark, rows) == {i: "\n\n".join(own[i]) for i in own}
    assert texts(spark, rows[2:7]) == {i: "\n\n".join(own[i]) for i in range(2, 7)}


def test_texts_do_not_depend_on_the_number_of_ranges(spark, monkeypatch):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        site, kind = i // 25, rng.choice([i, i // 8, i // 8])  # many pages in a row are copies
        own = "".join(f"<p>Paragraph {k} of text {kind} that is long enough to be told from the lines of a menu or footer.</p>"
                      for k in range(3))
        body = f"<article>{own}</article>" if i % 11 == 5 else own
        rows.append((i, f"http://{site}.example/{i // 10}/{i:02}", page(body, f"<p>Site {site}</p><p>Part {i // 5}</p>")))
    deal = type(spark.range(1)).repartitionByRange

    def with_ranges(n):
        monkeypatch.setattr(type(spark.range(1)), "repartitionByRange", lambda df, *by: deal(df, n, *by))
        return texts(spark, rows)

    whole = with_ranges(1)
    assert len(whole) == 60 and not any("Site" in text for text in whole.values())
    assert with_ranges(7) == whole and with_ranges(40) == whole


def test_odd_pages(spark):
    long = "<p>" + "x " * 200_000
    rows = [(1, None, None), (2, "", ""), (None, "http://", "plain &lt; text"), (4, "::", "<p"), (5, None, "<article><p>cut &am"),
            (6, "http://a.example", long), (6, "http://a.example", "<!-- open <p>x"), (7, "x", "<div class=ad>x")]
    got = texts(spark, rows)
    assert got[1] == got[2] == got[4] == got[7] == "" and got[None] == "plain < text" and got[5] == "cut &am"
    assert texts(spark, rows[:0]) == {}


def brute_lcs(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_long_pages_in_another_order_are_aligned():
    own = [f"line {i}" for i in range(40_000)]
    other = own[20_000:] + own[:20_000]
    assert len(page_text.common_lines(own, other)) == 20_000
    random.Random(3).shuffle(other)
    assert 300 < len(page_text.common_lines(own, other)) < 500


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(500):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 25))] for _ in range(2))
        found = page_text.common_lines(a, b)
        rest = iter(b)
        assert len(found) == brute_lcs(a, b) and all(any(a[i] == y for y in rest) for i in sorted(found))
