"""Filing index filter, first filing and download links."""

from marketframe.plans import filings

from landing import PAGE_SCHEMA, page, write


def index_page(rows):
    trs = "".join(f"<tr><td>{y}</td><td> {d} </td><td><a href='/f'>{f}</a></td></tr>" for y, d, f in rows)
    return f"<table><tr><th>資料年度</th><th>說明</th><th>檔案</th></tr>{trs}</table>"


def test_index_filter_and_links(spark, folder):
    old = index_page([("112 年度", "年度合併財務報告", "stale.pdf")])
    new = index_page([("100 年度", "年度", "a.pdf"), ("101 年度", "英文版-年度", "b.pdf"), ("101 年度", "第二季", "c.pdf"),
                      ("x 年度", "壞", "d.pdf"), ("102 年度", "年度", "e.pdf")])
    url = "https://doc.example/t57sb01?co_id=0050"
    write(folder, "landed_pages", [
        page(1, "filing_index", old, url=url), page(2, "filing_index", new, url=url),
        page(3, "filing_download", "<a>none</a><a href='/pdf/x.pdf'>x</a>", url="https://doc.example/d?co_id=0050"),
        page(4, "filing_download", "<a href='https://o.example/y.pdf'>y</a>", url="https://doc.example/d?co_id=2330"),
        page(5, "filing_download", "<p>no link</p>", url="https://doc.example/d?co_id=1101"),
    ], PAGE_SCHEMA)
    kept = sorted(tuple(r) for r in filings.filing_index_filter(spark, folder).collect())
    assert kept == [("0050", 3, 101, "第二季", "c.pdf"), ("0050", 5, 102, "年度", "e.pdf")]
    assert [tuple(r) for r in filings.first_filing(spark, folder).collect()] == [("0050", "c.pdf")]
    links = {r.co_id: r.link for r in filings.filing_links_extract(spark, folder).collect()}
    assert links == {"0050": "https://doc.filings.example/pdf/x.pdf", "2330": "https://o.example/y.pdf",
                     "1101": None}
