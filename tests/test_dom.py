from statforge.functions import dom


def test_script_end_tag_and_comments_are_not_text():
    root = dom.parse("<div class='a'>x<!-- hidden --><script>var s='</p>';</script> y</div>")
    assert root.select_one(".a").text() == "xy"
    assert root.select_one(".a").text(" ") == "x y"


def test_unclosed_and_unmatched_tags():
    root = dom.parse("<div class='box'><p>one<b>two</div><span class='after'>three</span></i>")
    box = root.select_one(".box")
    assert box.text() == "onetwo"
    assert root.select_one(".after").text() == "three"
    assert root.select_one(".box .after") is None


def test_void_elements_do_not_nest():
    root = dom.parse("<td><img class='flag' alt='SE'><a href='/x'>Name</a></td>")
    td = root.find("td")
    assert td.find("img", "flag").get("alt") == "SE"
    assert td.find("a").get("href") == "/x"
    assert td.find("img").descendants() == []


def test_entities_and_unicode_strip():
    root = dom.parse("<span class='n'> \tJos&eacute;&amp;Co \n</span><a href='/s?a=1&amp;b=2'>l</a>")
    assert root.select_one(".n").text() == "José&Co"
    assert root.find("a").get("href") == "/s?a=1&b=2"


def test_adjacent_sibling_and_compound_selectors():
    html = (
        "<div class='timeAndEvent'><div class='preposition'>in</div><a href='/e'>Grand Final</a>"
        "<a href='/f'>other</a></div><a class='a-reset x' href='/m'>m</a>"
    )
    root = dom.parse(html)
    assert root.select_one(".timeAndEvent .preposition + a").text() == "Grand Final"
    assert [n.get("href") for n in root.select("a.a-reset")] == ["/m"]
    assert len(root.select(".timeAndEvent a")) == 2


def test_child_combinator_and_document_order():
    root = dom.parse("<div class='m'><div class='s'>1</div><div><div class='s'>2</div></div><div class='s'>3</div></div>")
    assert [n.text() for n in root.select(".m > .s")] == ["1", "3"]
    assert [n.text() for n in root.select(".m .s")] == ["1", "2", "3"]


def _shape(node):
    out = []

    def rec(n, depth):
        out.append((depth, n.tag, tuple(sorted(n.attrs.items())), n.start, n.end))
        for c in n.children:
            if isinstance(c, str):
                out.append((depth + 1, "#", c))
            else:
                rec(c, depth + 1)

    rec(node, 0)
    return out


QUICK_CASES = [
    "<!DOCTYPE html><HTML><Body CLASS='x  y' data-v=\"a&gt;b\" hidden>t&nbsp;&#233;</Body></HTML>",
    "<div a=1 b = '2' c=\"3\"/><br/><img src=x.png ><p>a<b>b</p>c</b>",
    "<style>p{}</p></style><script type='t'>if (a<b) { x='</div>' }</SCRIPT >tail",
    "<!-- c -- ><div>after</div><!---->x",
    "<a href='/m?a=1&amp;b=2' title='x>y'>l</a></ div>",
]
# Markup the quick tokenizer leaves to the standard parser.
FALLBACK_CASES = [
    "<div>a < b</div>",
    "<?xml version='1.0'?><div>x</div>",
    "<div>x</div foo><span>y</span>",
    "<script>never closed",
    "<![CDATA[x]]><p>y</p>",
    "<div class='open>x</div>",
]


def test_quick_tokenizer_builds_the_standard_tree():
    for html in QUICK_CASES:
        dom._quick(html)
        assert _shape(dom.parse(html)) == _shape(dom.parse_standard(html)), html
    for html in FALLBACK_CASES:
        assert _shape(dom.parse(html)) == _shape(dom.parse_standard(html)), html


def test_repeated_tags_are_read_once(monkeypatch):
    read = []
    plain = dom._start_tag
    monkeypatch.setattr(dom, "_start_tag", lambda source: read.append(source) or plain(source))
    dom._TAGS.clear()
    root = dom.parse("<tr>" + "<td class='kd traditional-data'>1</td>" * 50 + "</tr>")
    assert len(root.select("tr .kd")) == 50
    assert read == ["<tr>", "<td class='kd traditional-data'>"]


def test_a_remembered_tag_does_not_change_what_follows():
    for html in ["<a title='x>y</a>", "<a title='x>y'>z</a>", "<p a='1'>x<template><b>y</b></template>z</p>", "<p a='1'>x<script></script>z"]:
        for _ in range(2):
            assert _shape(dom.parse(html)) == _shape(dom.parse_standard(html)), html
            assert dom.parse(html).text("|") == dom.parse_standard(html).text("|")


ROW_CASES = [
    "<table><tr><td class='a'>1<td class='b'>2</tr><tr><td>3</td></tr></table>",
    "<table><tr><td><table><tr><td>in</td></tr></table></td><td>out</td></tr></table>x",
    "<div><tr><td>1</div></td></tr>after",
    "<tr><td>1</td><!-- c --></i></tr><tr><td>&amp;<img class='f'></td></tr>",
    "<tr><td><script>var a='</tr>'</script>x</td></tr><tr><template><b>t</b></template>y</tr>",
    "<tr><td>never closed",
    "<tr/><td>1</td></tr><b>2</b>",
]


def test_rows_that_were_seen_before_give_the_standard_tree():
    for _ in range(2):
        for html in ROW_CASES:
            for page in (html, f"<body><p>{html}{html}</p></body>"):
                assert _shape(dom.parse(page)) == _shape(dom.parse_standard(page)), page


def _name_and_score(row):
    return row.select_one(".name"), row.select_one(".score")


def test_texts_are_looked_up_by_markup(monkeypatch):
    searched = []
    plain = dom.Node.select_one
    monkeypatch.setattr(dom.Node, "select_one", lambda self, selector: searched.append(selector) or plain(self, selector))
    rows = "".join(f"<tr><td class='name'><a href='/{i}'> n{i}&amp;</a> x</td><td class='score'>{i}</td></tr>" for i in range(50))
    page = dom.parse(f"<table>{rows}<tr><td class='score'></td></tr><tr><td class='name'><script>s</script></td></tr></table>")
    got = [row.texts_of(_name_and_score) for row in page.find_all("tr")]
    assert got == [[f"n{i}&x", str(i)] for i in range(50)] + [[None, ""], ["", None]]
    assert len(searched) == 6  # two for each kind of row


def test_tables_are_looked_up_whole_and_comments_are_not_kept():
    rows = "".join(f"<tr><td class='name'>n{i}</td><td class='score'>{i}</td></tr>" for i in range(5))
    html = f"<p class='name'>a &gt; b</p><table class='t'><tbody>{rows}</tbody></table><p class='score'>c</p>"
    page = dom.parse(f"<!-- first -->{html}")
    assert [n.text() for n in page.select(".name")] == ["a > b", "n0", "n1", "n2", "n3", "n4"]
    assert [n.text() for n in page.select(".score")] == ["0", "1", "2", "3", "4", "c"]
    assert page.select("tbody tr")[0].inside("table") and not page.find("table").inside("tbody")
    known = len(dom._TAGS)
    for i in range(100):
        again = dom.parse(f"<!-- {i} > {i} -->{html}")
        assert _shape(again) == _shape(dom.parse_standard(f"<!-- {i} > {i} -->{html}"))
    assert len(dom._TAGS) == known
    assert len(again.page.blocks) == 1  # the table, not each of its rows


def test_a_class_inside_and_outside_of_tables_is_found_in_page_order():
    row = "<table><tr><td class='x'>{}</td></tr></table>"
    html = "<p class='x'>1</p>" + row.format(2) + "<p class='x'>3</p>" + row.format(4) + "<p>a > b</p>"
    for root in (dom.parse(html), dom.parse_standard(html), dom.parse(html[:-12])):
        assert [n.text() for n in root.select(".x")] == ["1", "2", "3", "4"]
