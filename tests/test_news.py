"""News listings, articles, tag classes and company profiles."""

import datetime as dt

from marketframe.plans import news

from landing import PAGE_SCHEMA, PROFILE_SCHEMA, page, write


def article(headline, tags, date="2023/01/17 15:42", body=("a", "b", "c", "d", "e", "f")):
    spans = "".join(f"<span class='_1E-R'>{t}</span>" for t in tags)
    ps = "".join(f"<p>{x}</p>" for x in body)
    return (f"<html><body><h1 itemprop='headline'> {headline} </h1><div>{spans}</div>"
            f"<time>{date}</time>{ps}</body></html>")


def test_listing_pages_and_url_plan(spark, folder):
    url = "https://api.example/news_list?limit=30&page=1&startAt=1"
    write(folder, "landed_pages", [
        page(1, "news_listing", '{"items": {"last_page": 3, "data": [{"newsId": 7}, {"newsId": 8}]}}', url=url),
        page(2, "news_listing", '{"items": {"last_page": 0, "data": [{"x": 1}, {"newsId": 7}, {"newsId": 9}]}}',
             url=url),
        page(3, "news_listing", "not json", url=url),
    ], PAGE_SCHEMA)
    pages = sorted((r.page_id, r.n, r.page_url) for r in news.news_listing_pages(spark, folder).collect())
    assert [p[:2] for p in pages] == [(1, 1), (1, 2), (1, 3)]
    assert pages[1][2] == "https://api.example/news_list?limit=30&page=2&startAt=1"
    plan = {r.url.rsplit("/", 1)[1]: (r.first_seq, r.first_pos) for r in news.news_url_plan(spark, folder).collect()}
    assert plan == {"7": (1, 0), "8": (1, 1), "9": (2, 2)}


def test_ingest_latest_fetch_wins_and_export(spark, folder):
    write(folder, "landed_pages", [
        page(1, "news_article", article("H1", ["甲", "乙"])),
        page(2, "news_article", article("H1", ["丙"], date="2023/02/01 09:00")),
        page(3, "news_article", "<html><body><p>no headline</p></body></html>"),
    ], PAGE_SCHEMA)
    rows = news.news_ingest(spark, folder).collect()
    assert len(rows) == 1 and rows[0].tags == ["丙"] and rows[0].date == dt.date(2023, 2, 1)
    assert rows[0].content == ["e", "f"]
    out = news.news_export(spark, folder).first()
    assert (out.tags, out.content) == ("丙", "e\u0008f")


def test_profiles_topics_advisors_and_noise(spark, folder):
    write(folder, "landed_pages", [
        page(1, "news_article", article("n1", ["C", "a"], date="2023/01/01 09:00")),
        page(2, "news_article", article("n2", ["C", "b", "甲投顧"], date="2023/01/02 09:00")),
        page(3, "news_article", article("n3", ["C", "c", "趨勢分析"], date="2023/01/03 09:00")),
    ], PAGE_SCHEMA)
    write(folder, "profile_store", [{"name": "C", "tags": ["old"], "advisors": [], "advised_times": []},
                                    {"name": "Z", "tags": [], "advisors": ["x"], "advised_times": [dt.date(2022, 1, 1)]}],
          PROFILE_SCHEMA)
    got = {r.name: r for r in news.company_profiles_build(spark, folder).collect()}
    assert got["C"].tags == ["old", "a"] and got["C"].advisors == ["甲投顧"]
    assert got["C"].advised_times == [dt.date(2023, 1, 2)]
    assert (got["Z"].advisors, got["Z"].advised_times) == (["x"], [dt.date(2022, 1, 1)])
    kinds = {(r.headline, r.tag): (r.kind, r.noise) for r in news.tag_classify(spark, folder).collect()}
    assert kinds[("n2", "甲投顧")] == ("advisor", False) and kinds[("n3", "c")] == ("topic", True)
    assert kinds[("n1", "C")] == ("company", False)


def test_advisor_history_keeps_last_twenty(spark, folder):
    pages = [page(i, "news_article", article(f"h{i:02d}", ["C", f"{i:02d}投顧"],
                                             date=f"2023/01/{i:02d} 09:00")) for i in range(1, 26)]
    write(folder, "landed_pages", pages, PAGE_SCHEMA)
    write(folder, "profile_store", [{"name": "C", "tags": [], "advisors": ["s1", "s2", "s3"],
                                     "advised_times": [dt.date(2022, 1, 1)] * 3}], PROFILE_SCHEMA)
    row = news.company_profiles_build(spark, folder).first()
    assert row.advisors == [f"{i:02d}投顧" for i in range(6, 26)]
    assert row.advised_times == [dt.date(2023, 1, i) for i in range(6, 26)]


def test_bulk_reset(spark, folder):
    write(folder, "profile_store", [{"name": "C", "tags": ["t"], "advisors": ["a"],
                                     "advised_times": [dt.date(2023, 1, 1)]}], PROFILE_SCHEMA)
    row = news.profile_bulk_reset(spark, folder).first()
    assert (row.name, row.tags, row.advisors, row.advised_times) == ("C", [], [], [])


def _plain_windows(newer, older, clip=False):
    """The backward 30-day loop over a range, written plainly as a check."""
    out, top = [], newer
    while top > older:
        start = top - news.WINDOW_SECONDS
        out.append((max(start, older) if clip else start, top))
        top -= news.WINDOW_SECONDS
    return out


def test_backfill_windows_match_the_loop(spark):
    cases = [(100 * 86400, 0), (90 * 86400, 30 * 86400), (30 * 86400, 30 * 86400), (10, 20), (31 * 86400, 0),
             (30 * 86400 + 1, 0)]
    ranges = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(cases)], "id INT, newer LONG, older LONG")
    for clip in (False, True):
        got = {}
        for r in news.backfill_windows(ranges, clip).collect():
            got.setdefault(r.id, []).append((r.window_no, r.start_at, r.end_at))
        for i, (a, b) in enumerate(cases):
            want = list(enumerate(_plain_windows(a, b, clip)))
            assert sorted(got.get(i, [])) == [(n, s, e) for n, (s, e) in want], (i, clip)


def test_backfill_plan_marks_landed_windows(spark, folder):
    base = "https://api.finmedia.example/api/v2/content/news_list?limit=30&page=%d&startAt=%d&endAt=%d&part=0"
    w = news.WINDOW_SECONDS
    t0 = 1672502400
    write(folder, "landed_pages", [
        page(1, "news_listing", '{"items": {"last_page": 1, "data": []}}', url=base % (1, t0, t0 + w)),
        page(2, "news_listing", None, url=base % (1, t0 + w, t0 + 2 * w), status=504),
        page(3, "news_listing", '{"items": {"last_page": 1, "data": []}}', url=base % (1, t0 + 2 * w, t0 + 3 * w)),
        page(4, "news_listing", '{"items": {"last_page": 2, "data": []}}', url=base % (2, t0 + 2 * w, t0 + 3 * w)),
    ], PAGE_SCHEMA)
    rows = sorted(news.news_backfill_plan(spark, folder).collect())
    assert [(r.window_no, r.start_at, r.end_at, r.landed) for r in rows] == [
        (0, t0 + 2 * w, t0 + 3 * w, True), (1, t0 + w, t0 + 2 * w, False), (2, t0, t0 + w, True)]
    assert rows[1].url.endswith(f"page=1&startAt={t0 + w}&endAt={t0 + 2 * w}")
    # An explicit period: 2023-01-31 back to 2023-01-01, both at midnight in Taipei.
    one = news.news_backfill_plan(spark, folder, newer="2023-01-31", older="2023-01-01").collect()
    assert [(r.start_at, r.end_at, r.landed) for r in one] == [(t0, t0 + w, True)]
    assert news.news_backfill_plan(spark, folder, newer="2023-01-01", older="2023-01-31").count() == 0


def test_append_to_one_profile(spark):
    stored = spark.createDataFrame([("甲", ["a"]), ("乙", [])], "name string, tags array<string>")
    got = {r.name: r.tags for r in news.append_to_profile(stored, "乙", "tags", "b").collect()}
    assert got == {"甲": ["a"], "乙": ["b"]}
