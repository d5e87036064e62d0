"""HTML text, meta tags, summaries and link extraction on made-up pages."""

from __future__ import annotations

from ferret.functions.html import page_meta, page_text


def test_page_text_fixture():
    assert page_text('<title>Hi</title><style>x</style><p>A &amp; B <img alt=cat>') == ("Hi", "Hi A & B [cat]")
    title, body = page_text("<html><script>var a = '<p>';</script><!-- c --><b>x</b>y<br>z</html>")
    assert title == "" and body == "xy z"


def test_page_meta_fixture():
    assert page_meta('<meta name=Author content=ANON>') == {"author": "anon"}
    assert page_meta('<META HTTP-EQUIV="Refresh" CONTENT="5"><meta name="a" content="1"><meta name="A" content="2">') == {
        "refresh": "5",
        "a": "2",
    }
    assert page_meta("<p>none</p>") is None
