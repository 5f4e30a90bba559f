import time

import pytest

from salesmart.llm.markup import visible_text


@pytest.mark.parametrize(
    ("html", "words"),
    [
        ("<p>One <b>two</b>&nbsp;three</p>", "One two three"),
        ("a<NAV class='x'>menu</nav >b<!-- no <nav> -->c", "a b c"),
        ("<header>top</header><h1>x</h1><footer>end", "x end"),
        ("<nav>open <p>text <!-- open", "open text"),
        ("<navy>kept</navy><script>if (a<b) {}</script>", "kept"),
        ("1 < 2", "1 < 2"),
        (None, ""),
    ],
)
def test_only_the_text_of_the_page_is_left(html, words):
    assert " ".join(visible_text(html).split()) == words


@pytest.mark.parametrize("broken", ["<nav>", "<!--", "<", "<nav></nav>", "<header ", "</nav>", "&a"])
def test_broken_markup_takes_linear_time(broken):
    page = broken * (5_000_000 // len(broken))
    start = time.process_time()
    visible_text(page)
    assert time.process_time() - start < 5
