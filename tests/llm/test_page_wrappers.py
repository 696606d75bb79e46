"""Articles inside elements whose class or tag usually marks what surrounds an article."""

import pytest

from tradeyard.llm import html

ARTICLE = "<article><h1>A title</h1><p>" + "Some words of the article. " * 9 + "</p></article>"
ASIDES = "<div class='sidebar'><p>Other things</p></div><div class='comments'><article>" + "A reader says so. " * 4 + "</article></div>"


@pytest.mark.parametrize("opening", ["<div class='content with-sidebar'>", "<div class='elementor-widget'>", "<form id='page'>"])
def test_a_wrapper_around_the_article_is_kept(opening):
    closing = "</form>" if "form" in opening else "</div>"
    found = html.blocks(html.parse(f"<body>{opening}{ARTICLE}{ASIDES}{closing}<footer>The end</footer></body>"))
    assert found == ["A title", ("Some words of the article. " * 9).strip()]


def test_long_comments_stay_asides():
    page = f"<body><h1>A title</h1><p>Short.</p>{ASIDES}</body>"
    assert html.blocks(html.parse(page)) == ["A title", "Short."]


def test_a_page_without_text():
    assert html.blocks(html.parse(None)) == html.blocks(html.parse("<form class='menu'></form>")) == []
