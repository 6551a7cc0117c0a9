import itertools
import random
import time

import pytest

from ledgerflow.llm import page_text


def test_cut_is_the_cheapest_of_all_labellings():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 9)
        evidence = [rng.uniform(-3, 3) for _ in range(n)]
        joined = [(a, b, rng.uniform(0, 3)) for a in range(n) for b in range(a) if rng.random() < 0.4]

        def cost(labels):
            return sum(max(-e, 0) if kept else max(e, 0) for e, kept in zip(evidence, labels)) + \
                sum(w for a, b, w in joined if labels[a] != labels[b])

        least = min(cost(labels) for labels in itertools.product([False, True], repeat=n))
        assert cost(page_text.content_side(evidence, joined)) == pytest.approx(least)


# Pages made up for the test.
@pytest.mark.parametrize("page, text", [
    ('<article><p>Before it.</p><div class="article-ad">Buy it now, it is good and cheap.</div><p>After it.</p></article>',
     "Before it.\nAfter it."),
    ('<article><p>Story.</p><div class="comment-text"><div><p>I liked it a lot, thank you so much.</p></div></div></article>', "Story."),
    ('<article class="category-social"><p>All of it.</p></article>', "All of it."),
    ('<article><h1><a href="/">Title</a></h1><p>One.</p><p><a href="/x">A link</a></p><p>Two.</p></article>',
     "Title\nOne.\nA link\nTwo."),
    ('<article><p>One.</p><ul><li><a>Home</a><li><a>News</a><li><a>Sport</a><li><a>Mail</a></ul><p>Two.</p></article>', "One.\nTwo."),
    ("<div><p>A page without any marks, but with whole sentences.</p><p>And more.</p></div><ul><li><a>x</a><li><a>y</a></ul>",
     "A page without any marks, but with whole sentences.\nAnd more."),
])
def test_neighbours_decide_doubtful_blocks(page, text):
    assert page_text.main_text(page) == text


def test_long_pages_take_seconds():
    started = time.monotonic()
    page = "<main>" + ("<div><p>Some words.</p><ul>" + "<li><a>x</a></li>" * 5 + "</ul></div>") * 16000 + "</main>"
    assert page_text.main_text(page) == "\n".join(["Some words."] * 16000)
    assert time.monotonic() - started < 60


def test_classifier_is_fitted_to_marked_elements(spark):
    menu = "<nav><p>short words</p><p>few words</p></nav>"
    article = "<article><p>" + "many words of a long text " * 20 + "</p></article>"
    pages = spark.createDataFrame([(menu + article,)] * 50 + [(None,), ("",)], "html string")
    default, fitted = page_text.BlockModel(), page_text.fit_blocks(pages)
    short, long = (4, 0, 0, 0, 0), (10, 0, 0, 0, 0)
    assert fitted.evidence(short) < min(0, default.evidence(short)) and fitted.evidence(long) > 0
    assert page_text.fit_blocks(pages.limit(0)).weights == pytest.approx(default.weights)
