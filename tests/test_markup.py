"""The small HTML tree on untidy, hand-written markup."""

import tracemalloc

from marketframe.sources.markup import cells_of_row, parse_html, rows_of_table, table_texts
from marketframe.sources.pages import decode_body, options_layout, tables_layout


def test_unclosed_cells_and_rows():
    root = parse_html("<table><tr><td>a<td>b<tr><td>c</table>")
    rows = rows_of_table(root.find("table"))
    assert [[c.text() for c in cells_of_row(r)] for r in rows] == [["a", "b"], ["c"]]


def test_script_text_is_kept_apart():
    root = parse_html("<td><script>GenLink2stk('AS1','x');</script>tail</td>")
    td = root.find("td")
    assert td.text() == "tail"
    assert "GenLink2stk" in td.find("script").raw_text()


def test_br_inside_header_and_nested_tables():
    root = parse_html("<table id=m><tr><td><table><tr><th>a<br>b</th></tr></table></td></tr></table>")
    inner = root.find("table", id="m").find_all("table")
    assert len(inner) == 1 and inner[0].find("th").text() == "ab"
    assert len(rows_of_table(root.find("table", id="m"))) == 1


def test_paragraph_direct_text_nodes():
    root = parse_html("<p>one<b>bold</b>two<p>three")
    assert [p.own_texts() for p in root.find_all("p")] == [["one", "two"], ["three"]]


def test_decode_falls_back_to_cp950():
    assert decode_body("中文".encode("utf-8")) == ("utf-8", "中文")
    assert decode_body("證券".encode("cp950")) == ("cp950", "證券")
    assert decode_body(None) == (None, None)


def test_options_of_a_select():
    html = "<select id=ic_option><option value=01>電子<option value=02> 科技 </select><option value=9>x</option>"
    got = options_layout("ic_option")(html)
    assert got["options"] == [{"value": "01", "text": "電子"}, {"value": "02", "text": " 科技 "}]


def test_tables_as_texts():
    html = "<table><tr><th>a<b>b</b><td>c<script>x</script><tr><td>d<table><tr><td/><td>e</table>f</table>"
    assert table_texts(html) == [[[("th", "ab"), ("td", "c")], [("td", "def")]], [[("td", ""), ("td", "e")]]]


def test_a_long_table_takes_little_memory():
    html = "<table>" + "<tr><td>1101</td><td>99,000</td><td>55,186,240</td><td>54,855,852</td></tr>" * 5_000 + "</table>"
    tracemalloc.start()
    try:
        tables = tables_layout(html)["tables"]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(row) for row in tables[0]] == [4] * 5_000
    assert peak < 12 * len(html)
