import re

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.html_text import extract_text, main_text, page_text_job
from tests.conftest import sf_dir
from tests.llm.helpers import by_id

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header>Site</header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use <b>cookies</b></div>
<article><h1>A&amp;B &lt;i&gt;</h1><p title="a > b">One <b>tw</b>o<br>three\n  four<p>Fi&#118;e 1 < 2
<div class="ad">Buy</div><p>six<form>Name <input></form><section id=comments><p>Nice!<article>me too</article></section></article>
<aside>Side</aside><footer>&copy; x</footer></body></html>"""


@pytest.mark.parametrize(
    "page, text",
    [
        (PAGE, "A&B <i> One two three four Five 1 < 2 six"),
        ("", ""),
        ("plain words", "plain words"),
        ("<p>cut <b>off</b> &am", "cut off &am"),
        ("<article><p>kept</p><!-- never closed <p>x</p>", "kept"),
        ('<article><p class="a>kept</p></article>', "kept"),
        ("<ARTICLE><P>Upper</P></ARTICLE><FOOTER>no", "Upper"),
        ("<article class='comment'>spam</article><main><p>real</main>", "real"),
        ("<article></article>", ""),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_unmarked_article_is_found_by_its_surge_of_text():
    words = "word " * 40
    page = "<div>Home</div><br><br><br><br>" + f"<div>Title</div><div>{words}</div><div>{words}</div>" + "<br>" * 4 + "<div>Imprint</div>"
    assert main_text(page) == f"Title {words}{words}".strip()


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, "<p>é 😀</p>"), (3, "u", "<p>" + "x " * 200_000), (3, "u", "<p>" + "<b>" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id, r.n_chars) for r in got.collect()) == [(1, 0), (2, 3), (3, 0), (3, 399_999)]
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_of_the_sample_pages(spark):
    """On the sample pages every block of the article element is article text."""
    folder = sf_dir("sf0.01")
    got = by_id(page_text_job(spark, folder), "page_id")
    for row in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search(r"<article>(.*?)(</article>|$)", row.html, re.S)[1]
        words = re.sub(r"&(?=\w*$)", "&", re.sub(r"</?(b|i|em|a)\b[^>]*>", "", article))
        words = " ".join(re.sub(r"<[^>]*>", " ", words).replace("&quot;", '"').replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&").split())
        assert got[row.page_id].text == words
