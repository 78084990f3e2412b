"""Test HTML-to-text rendering on synthetic pages with hand-written expected output."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tillhouse.llm import queries
from tillhouse.llm.html_text import extract_text, render_page

TAGS = "p div b a ul ol li table tr td th caption tbody pre h1 br dd dl blockquote span".split()
MARKUP = st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("a \n <b> b</b><i>c</i> ", "a bc"),
        (
            "<h1>Title</h1><p>one<p>two<div>a</div><div>b</div>",
            "Title\n\none\n\ntwo\n\na\nb",
        ),
        ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
        ("a</p>b", "a\n\nb"),
        ("<b><p>x</b>y</p>z", "xy\n\nz"),
        ("<pre>\n  a  b\n\n\tc</pre>d", "  a  b\n\n\tc\n\nd"),
        ("1 < 2 &amp;&nbsp;&#65;&copy &#" + "0" * 5000 + "66;", "1 < 2 & A© B"),
        ('<a title="a > b" href=x>link</a><!-- <p>no --><?no?><!-- never ends', "link"),
        (
            '<script>"</p><p>no"</SCRIPT><style>p{}</style><template><p>no</template>yes',
            "yes",
        ),
        (
            '<p hidden>no<p style="DISPLAY: none !important">no<p>yes<dialog>no</dialog>',
            "yes",
        ),
        (
            '<i style="visibility:hidden">no<b style="visibility:visible">yes</b></i>',
            "yes",
        ),
        (
            'a<span style="display:block">b</span><div style="display:inline">c</div>d',
            "a\nb\ncd",
        ),
        ("<svg><title/><text>drawn</text></svg> after", "drawn after"),
        (
            "<ul><li>a<ul><li>b<li>c<br>d</ul><li hidden>no<li>e</ul>",
            "* a\n  * b\n  * c\n    d\n* e",
        ),
        ("<ol start=9><li>a<li>b<br>c<li value=1>d</ol>", "9. a\n10. b\n    c\n1. d"),
        (
            "<dl><dt>term<dd>meaning</dl><blockquote>said</blockquote>",
            "term\n  meaning\n\n  said",
        ),
        ("<table><th>name<th>n<tr><td>a<td align=right>100", "name  n\na     100"),
        ("<table><tr><td align=right>1<td>x<tr><td>100<td>y</table>", "  1  x\n100  y"),
        ("<table><td>a<br>b<td>c<tr><td>漢字<td>d</table>", "a     c\nb\n漢字  d"),
        (
            "<table><td rowspan=2>tall<td colspan=2>a wide cell<td>z<tr><td>b<td>c<td>d</table>",
            "tall  a wide cell  z\n      b  c         d",
        ),
        (
            "<table><caption>Cap</caption><tr><td>a</td></tr>stray</table>",
            "Cap\nstray\na",
        ),
        (
            "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>",
            "a  b  c  e\n   d",
        ),
        ("<td>no table</td>", "no table"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<table><td>" * 2000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_renders_expected_layout(html, text):
    assert render_page(html)[1] == text


@given(st.lists(MARKUP | st.just("x"), max_size=60))
def test_arbitrary_tag_nesting_does_not_drop_or_duplicate_text(fragments):
    assert render_page("".join(fragments))[1].count("x") == fragments.count("x")
