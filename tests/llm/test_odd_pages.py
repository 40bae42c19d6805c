"""Page texts from broken, deep and unusual markup, all made up for the tests; toxicity in long clauses."""

import random
import time

import pytest

from postflux.llm import html_text, toxicity


def _extract(spark, pages):
    rows = [(i, "http://site.example/p", page, "kept") for i, page in enumerate(pages)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, _site string")).collect()
    assert all(r["_site"] == "kept" for r in found)
    return [r.text for r in sorted(found)]


@pytest.mark.parametrize("page, text", [
    ("<div>" * 100_000 + "deep" + "</div>" * 100_000 + "<p>after</p>", "deep\n\nafter"),
    ("<p>one</p>" + "</b></section>" * 100_000 + "<p>two", "one\n\ntwo"),
    ("<p>text</p>" + "<a title=\"x' " * 80_000, None),
    ("<p>text</p>" + "<a title='x " * 80_001 + ">", None),
    ("<p>text</p>" + "<!x" * 300_000, None),
    ("a < b <3 <p title='1 > 0'>c</p><!-- <p>no</p> --><script>'<p>'</script>d<!-- e", "a < b <3\n\nc\n\nd"),
])
def test_broken_pages_take_linear_time(page, text):
    start = time.perf_counter()
    root = html_text.parse(page)
    found = html_text.main_text(root, html_text.content_region(html_text.template_of(root)))
    assert time.perf_counter() - start < 5
    assert found == text if text else found.startswith("text")


def _story(rng):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=30)) for _ in range(3)]


def test_pages_with_their_own_classes_share_a_template(spark):
    """Categories, tags and ids that only some pages have don't hide the boxes that all have."""
    rng = random.Random(3)
    pages, want = [], []
    for i in range(60):
        paragraphs = _story(rng)
        names = f'id="post-{rng.random()}" class="post category-{rng.choice("abcdefghij")} tag-{"xyz"[i % 3]}{chr(97 + i % 26)}"'
        comments = '<div class="comments-area"><p>First!</p></div><div id="disqus_thread"><p>Loading replies</p></div>'
        pages.append(
            f'<body class="p{i}"><nav><p>Home</p></nav><div id="wrap-{rng.random()}"><article {names}>'
            + "".join(f"<p>{p}</p>" for p in paragraphs)
            + f'<div class="box"><p>Join our club today</p></div>{comments}</article></div><footer>Imprint</footer></body>'
        )
        want.append("\n\n".join(paragraphs))
    assert _extract(spark, pages) == want
    templates = [html_text.template_of(html_text.parse(p)) for p in pages]
    whole = templates[0]
    for template in templates[1:]:
        whole = html_text.merged(whole, template)
    size = lambda node: 1 + sum(map(size, node[3]))
    assert size(whole) <= 2 * size(templates[0])


def test_a_clause_counts_whole_however_long_its_words():
    score = toxicity.Scorer([])
    said = lambda letters: score("He said " + ("x" * letters + " ") * 9 + "idiot")[0]
    assert said(4) == said(400)
    assert score("Good. You idiot! Fine")[0] == score("You idiot")[0] > score("You. Idiot")[0]
