"""The HTML tree builder and the explorer-page row parser on pages built here."""

import pyarrow as pa

from chainlens.sources.ethereum import _raw_rows, eth_transactions
from chainlens.sources.html import OUTPUT_CHARS, OUTPUT_ROWS, find_elements, in_batches, parse_html


def test_tree_rules():
    doc = parse_html(
        "<html><head><script>if (a < b) { document.write('</p><tr>'); }</script></head>"
        "<body><p>one&nbsp;two<br>three<p>nested</p></p><!-- note --><div class='x y'>&amp;<b>bold</b></div>"
        "<span>stray</i>end</span></body></html>"
    )
    assert [e.tag for e in doc.find_all("tr")] == []  # markup inside a script is text
    p = doc.find_all("p")
    assert len(p) == 2 and p[0].text() == "one\xa0twothreenested"  # unclosed p keeps nesting
    assert doc.find("div", "class", "y").text() == "&bold"  # class matches one token
    assert doc.find("div", "class", "x y") is not None  # or the whole value
    assert doc.find("span").text() == "strayend"  # a stray end tag is ignored
    assert doc.find("script").text() == ""  # script bodies are not element text


def _row(txid="0xabc", block="19394261", from_label="  Alice\t", from_addr="0x1", to_label="0xdead",
         to_addr="0x2", amount="1.5 ETH", value="$4,650.00", fee="0.0012", copy=True, cells=12):
    copy_from = f'<a title="Copy Address" data-clipboard-text="{from_addr}"></a>' if copy else ""
    tds = [
        "<td><a class='btn'>eye</a></td>",
        f"<td><span><a class='hash myFnExpandBox_searchVal' href='/tx'>{txid}</a></span></td>",
        "<td><span> Transfer </span></td>",
        f"<td><a>{block}</a></td>",
        "<td><span>2 mins ago</span></td>",
        "<td></td>", "<td></td>",
        f"<td><a href='/a'>{from_label}</a>{copy_from}</td>",
        "<td><i>-></i></td>",
        f"<td><a>{to_label}</a><a title='Copy Address' data-clipboard-text='{to_addr}'></a></td>",
        f"<td><span>{amount}</span><span>{value}</span></td>",
        f"<td>{fee}</td>",
    ][:cells]
    return "<tr>" + "".join(tds) + "</tr>"


def test_explorer_rows(spark):
    header = "<tr><th>Hash</th></tr>"
    # Made-up explorer page: valid rows and rows with each kind of defect.
    page = "<table>" + header + "".join(
        [
            _row(),
            _row(amount="1,234 ETH"),
            _row(fee="0.001<span>gas</span>"),
            _row(copy=False),
            _row(cells=11),
            _row(from_label="0x1", to_label=" Bob &amp; Co "),
            _row(block="12a"),
        ]
    ) + "</table>"
    pages = spark.createDataFrame([(7, page), (8, "<html>Access denied</html>")], "page_id long, html string")
    rows = {r["pos"]: r for r in eth_transactions(pages).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    ok = rows[1]
    assert ok["error"] is None and ok["txid"] == "0xabc" and ok["blockno"] == 19394261
    assert ok["method"] == " Transfer " and ok["age"] == "2 mins ago"
    assert ok["amount"] == 1.5 and ok["value"] == 4650.0 and ok["fee"] == 0.0012
    assert ok["from_name"] == "Alice" and ok["to_name"] is None
    for pos in (2, 3, 4, 5, 7):
        assert rows[pos]["error"] is not None and rows[pos]["txid"] is None and rows[pos]["amount"] is None
    assert rows[6]["from_name"] is None and rows[6]["to_name"] == "Bob & Co"


def test_find_elements(spark):
    pages = spark.createDataFrame(
        [(1, "<a title='Copy Address' data-clipboard-text='0x1'>x</a><a title='Other'>y</a><a title='Copy Address'>z</a>")],
        "page_id long, html string",
    )
    got = find_elements(pages, "a", "title", "Copy Address").orderBy("pos").collect()
    assert [(r["pos"], r["text"]) for r in got] == [(0, "x"), (1, "z")]
    assert find_elements(pages, "a").count() == 3


def test_found_elements_come_in_batches_of_bounded_size():
    many = in_batches(((i, [("class", "x")]) for i in range(OUTPUT_ROWS + 1)), pa.schema([("i", pa.int64()), ("attrs", pa.map_(pa.string(), pa.string()))]))
    assert [b.num_rows for b in many] == [OUTPUT_ROWS, 1]


def test_page_rows_come_in_batches_of_bounded_size():
    # Made-up pages with far more text than usual.
    html = "<table><tr></tr>" + _row(fee="9" * (OUTPUT_CHARS // 2)) * 2 + "</table>"
    pages = pa.RecordBatch.from_pydict({"page_id": [1, 2, 3], "html": [html, None, html]})
    batches = list(_raw_rows([pages]))
    assert [b.num_rows for b in batches] == [2, 2]
    assert [r for b in batches for r in zip(b["page_id"].to_pylist(), b["pos"].to_pylist())] == [(1, 1), (1, 2), (3, 1), (3, 2)]
