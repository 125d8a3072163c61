"""Leaf blocks of pages with markup that hides text."""

from __future__ import annotations

from formline.llm.main_text import blocks


def test_only_the_content_of_an_svg_is_hidden():
    page = '<p><svg class="icon"/>One</p><p>Two<svg viewBox="0 0 1 1"><text>drawn</text></svg></p><p>Three</p>'
    assert [text for text, _, _ in blocks(page)] == ["One", "Two", "Three"]
