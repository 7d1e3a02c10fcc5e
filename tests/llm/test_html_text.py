import pytest

from matchlab.llm.html_text import extract_text, main_text

LONG = "This is the long text of an article that was written for the test and it is about nothing at all."
# A made-up page with every kind of furniture around and inside the article.
PAGE = f"""<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="nav-open"><header><a href="/">Site</a></header><nav><ul><li><a href="/a">a</a></li></ul></nav>
<div class="ad">{LONG}</div><article><header><h1>Title &lt;1&gt;</h1></header><p>{LONG}<p>Short.
<!-- hidden > --><p><b>Bold</b>ness  &amp  more&nbsp;text<br>next</p><div class="share">Share this</div>
<section id="comments"><p>{LONG} A reader.</p></section><aside>{LONG}</aside><form>Mail: <input></form><p>End</article>
<div class="sidebar"><p>{LONG}</p></div><footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "\n".join(["Title <1>", LONG, "Short.", "Boldness & more text next", "End"])


def test_page_without_article_uses_block_rules():
    page = f"<p>Menu</p><ul><li><a href=x>{LONG}</a></ul><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><div class=footer>c</div>"
    assert main_text(page) == "\n".join([LONG, "Yes.", LONG])


@pytest.mark.parametrize("frame", [
    '<article style="overflow:hidden">', '<div class="overflow-hidden"><article>', '<div data-x="hidden"><main>',
    '<div class="content-sidebar-wrap"><main>', '<div class="has-sidebar"><article>', '<form action="/"><article>',
    '<div class="sidebar-layout"><p>Skip</p><article>', '<form action="/">', '<article><h1></h1><div class="has-sidebar">',
    '<div class="comments-open"><article>', '<main><div class="has-sidebar"><article>'])
def test_frames_around_the_page_keep_its_text(frame):
    page = f'<nav>Menu</nav>{frame}<p>{LONG}</p><p>End</p><div class="comments"><p>{LONG} A reader.</p></div>'
    assert main_text(page).removeprefix("Skip\n") == f"{LONG}\nEnd"


def test_only_whole_names_are_furniture():
    for name in ("search-algorithms", "navigation-history", "related-work", "social_policy", "adsorption", "shareholders"):
        page = f'<nav>Menu</nav><article><p>{LONG}</p><div class="part {name}"><p>{LONG}</p></div></article>'
        assert main_text(page) == f"{LONG}\n{LONG}", name
    for name in ("site-footer", "comment-list", "shareButtons", "ad-slot-3", "related posts", "post__comments", "AD"):
        page = f'<article><p>{LONG}</p><div class="{name}"><p>{LONG}</p></div><p>End</p></article>'
        assert main_text(page) == f"{LONG}\nEnd", name


def test_hidden_parts_and_other_articles_stay_out():
    for mark in ("hidden", 'hidden=""', "aria-hidden=true", 'style="color:red; display: none"'):
        assert main_text(f"<div {mark}><article><p>{LONG} Unseen.</p></article></div><article><p>{LONG}</article>") == LONG
    other = f'<div id="comments"><article class="comment"><p>{LONG} A reader.</p></article></div>'
    assert main_text(f"<main><article><p>{LONG}</p></article>{other}</main>") == LONG
    assert main_text(f"<article><p>Short story.</p>{other}</article>") == "Short story."


def test_text_without_known_stop_words_is_kept():
    polish = "Wczoraj wieczorem drużyna gospodarzy wygrała mecz dzięki świetnej obronie oraz skutecznym rzutom."
    chinese = "昨天晚上主队凭借出色的防守赢得了比赛。" * 5
    code = "result = compute(first_value, second_value) + offset_table[index_number] * 17"
    for text in (polish, chinese, code):
        page = f"<nav>Menu</nav><p>{text}</p><p>{text}</p><footer>Us</footer>"
        assert main_text(page) == f"{text}\n{text}"
    assert main_text(f"<nav>M</nav><p>{polish}</p><p>{polish}</p><p>{LONG}</p><footer>Us</footer>").count(polish) == 2
    cells = [f"cell {i}" for i in range(40)]
    table = "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</table>"
    assert main_text(f"<nav>M</nav>{table}<footer>Us</footer>") == "\n".join(cells)
    assert main_text(f"<nav>M</nav><p>{LONG}</p>{table}<footer>Us</footer>") == "\n".join([LONG, *cells])


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<script>x") == main_text("<p") == ""
    assert main_text("<article><p>a < b") == "a < b"
    assert main_text("<article><p>" + "x " * 200_000 + "</artic") == ("x " * 200_000).strip()
    assert main_text("<article>" + '<b "' * 20_000) == ""


def test_table_with_nulls_repeats_and_extra_columns(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(((r.page_id or 0), r.text, r.n_chars) for r in extract_text(pages).collect())
    text = main_text(PAGE)
    assert found == [(0, "", 0), (1, text, len(text)), (1, text, len(text))]
    assert extract_text(pages.limit(0)).count() == 0
