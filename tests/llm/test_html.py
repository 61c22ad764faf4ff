import time

from creatorlens.llm.html import extract_text, visible_text

# Invented markup with left-out and misplaced tags.
PAGES = [
    ("<head><title>No</title><style>p{}</style></head><body><h1>A &amp; B</h1><p>one<p>two <b>bold</b>, end<br>new</body>",
     "A & B\n\none\n\ntwo bold, end\nnew"),
    ("<ul><li>x<li>y<ol><li>in<li>er</ol></ul>after", "- x\n- y\n  1. in\n  2. er\n\nafter"),
    ("<table><tr><th>Name<th>Age<tr><td>Al<td>7<tr><td>Barbara<td>12</table>", "Name    | Age\nAl      | 7\nBarbara | 12"),
    ('a<script>var t="</p>";</script><!-- no --><div hidden>no<p>no</div><div style="display: none">no</div> b', "a b"),
    ("<pre>  keep\n   this</pre>x<noscript>no</noscript>", "  keep\n   this\n\nx"),
    ("1 < 2 &lt;b> <textarea>a<b></textarea>", "1 < 2 <b>\na<b>"),
    (None, ""), ("", ""), ("</div></p>", ""), ("<div>" * 3000 + "deep", "deep"), ("<p>open <a href='>'>x", "open x"),
    ("<td>cell</td> text", "cell text"), ("<script>never closed", ""), ("<!-- never closed", ""),
    ('<a title="a hidden gem">gem</a> <b data-x="style=\'display:none\'">b</b> <i class=x HIDDEN>no</i><i style=display:none>no</i>',
     "gem b"),
    ('a<svg width="9"><title>no</title><defs><text>no</text></defs><path d="M0"/>no<text x="1">Sales <tspan>up</tspan></text>'
     "<text/><text>2024</text></svg>b<svg/>c", "a\nSales up\n2024\nbc"),
]


def test_layout_of_pages():
    for html, text in PAGES:
        assert visible_text(html) == text, html[:80]


def test_broken_markup_takes_linear_time():
    """Made-up pages of 400 kB whose tags, quotes or elements never end."""
    for part in ("<a \"", "<a '\">", "<!x", "<b><li>", "<p><td><b><div>", "<table><tr><td rowspan=0 colspan=1000>", "<tr><td rowspan=99>x<td>"):
        start = time.process_time()
        visible_text("<table>" + part * (400_000 // len(part)))
        assert time.process_time() - start < 20, part


def test_all_pages_keep_their_rows(spark):
    rows = [(i, "u", html, "x") for i, (html, _) in enumerate(PAGES * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {i: text for i, (_, text) in enumerate(PAGES * 2)}
    assert extract_text(pages.limit(0)).count() == 0
