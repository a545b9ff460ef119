"""Streaming jobs equal their batch jobs, also after a restart and a replay."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from marketframe.plans import exchange
from marketframe.streaming import streams
from marketframe.sources.tables import table_path

from landing import PAGE_SCHEMA, page


def land(table, landing, start, stop):
    pq.write_table(table.slice(start, stop - start), os.path.join(landing, f"part-{start:08d}.parquet"))


def test_quote_stream_restart_equals_batch(spark, sf01, tmp_path):
    table = pq.read_table(table_path(sf01, "quote_feed")).sort_by("landed_at")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    land(table, landing, cuts[0], cuts[1])
    streams.quote_feed_stream(spark, landing, state)
    # The job stops here; more files land; it is started again on the same state.
    land(table, landing, cuts[1], cuts[2])
    land(table, landing, cuts[2], cuts[3])
    got = streams.quote_feed_stream(spark, landing, state)
    want = exchange.daily_quotes(spark, sf01).select("stock_id", "date", "close", "high", "change", "trade_volume")
    assert sorted(got.collect()) == sorted(want.collect())


def test_quote_stream_replay_is_harmless(spark, sf01, tmp_path):
    table = pq.read_table(table_path(sf01, "quote_feed")).sort_by("landed_at")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    land(table, landing, 0, table.num_rows)
    first = sorted(streams.quote_feed_stream(spark, landing, state).collect())
    # Replaying the same rows as a later batch must not change the stored table.
    pq.write_table(table, os.path.join(landing, "part-replay.parquet"))
    again = sorted(streams.quote_feed_stream(spark, landing, state).collect())
    assert first == again


def test_broker_stream_restart_and_replay_equal_batch(spark, sf01, tmp_path):
    from marketframe.plans import brokers

    table = pq.read_table(table_path(sf01, "landed_pages")).sort_by("seq")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    n = table.num_rows
    land(table, landing, 0, n // 2)
    streams.broker_pages_stream(spark, landing, state)
    # Restart with the rest landed, and the first half landed again as a replay.
    land(table, landing, n // 2, n)
    pq.write_table(table.slice(0, n // 2), os.path.join(landing, "part-replay.parquet"))
    got = streams.broker_pages_stream(spark, landing, state)
    want = brokers.broker_trades_ingest(spark, sf01).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    ledger = streams.broker_page_ledger_of(spark, state)
    assert sorted(ledger.collect()) == sorted(brokers.broker_page_ledger(spark, sf01).collect())


def test_filing_stream_restart_and_replay_equal_batch(spark, data_root, tmp_path):
    from marketframe.plans import statements

    folder = os.path.join(data_root, "sf0.1")
    table = pq.read_table(table_path(folder, "filing_archives")).sort_by("landed_at")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    n = table.num_rows
    land(table, landing, 0, n // 2)
    streams.filing_inbox_stream(spark, landing, state)
    land(table, landing, n // 2, n)
    pq.write_table(table.slice(0, 1), os.path.join(landing, "part-replay.parquet"))
    got = streams.filing_inbox_stream(spark, landing, state)
    want = statements.statement_items(spark, folder).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    ledger = streams.filing_ledger_of(spark, state).select("member_name", "status", "reason", "items")
    assert sorted(ledger.collect()) == sorted(statements.filing_ledger(spark, folder).collect())


def test_profile_stream_restart_and_replay_equal_batch(spark, sf01, tmp_path):
    from marketframe.plans import news

    table = pq.read_table(table_path(sf01, "landed_pages")).sort_by("seq")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    n = table.num_rows
    base = news.profiles(spark, sf01)
    land(table, landing, 0, n // 3)
    streams.company_profile_stream(spark, landing, state, base)
    land(table, landing, n // 3, n)
    pq.write_table(table.slice(0, n // 3), os.path.join(landing, "part-replay.parquet"))
    got = streams.company_profile_stream(spark, landing, state, base)
    want = news.company_profiles_build(spark, sf01)

    def norm(df):
        return sorted((r.name, tuple(r.tags), tuple(r.advisors), tuple(r.advised_times)) for r in df.collect())

    assert norm(got) == norm(want)


ARTICLE = ("<h1 itemprop='headline'>{}</h1><time>2023/02/0{} 09:00</time>{}" + "<p>x</p>" * 5).format


def article(number, headline, day, *tags):
    """A landed article made up for the test."""
    return page(number, "news_article", ARTICLE(headline, day, "".join(f"<span class='_1E-R'>{t}</span>" for t in tags)))


def _mentions(df):
    return {(r.headline, r.pos): (r.name, str(r.date), tuple(r.topics), tuple(r.advisors)) for r in df.collect()}


def test_mentions_follow_the_latest_fetch(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    landing.mkdir()
    names = spark.createDataFrame([(n, ["old"], [], []) for n in ("Acme", "Bolt", "Cog")],
                                  "name string, tags array<string>, advisors array<string>, advised_times array<date>")

    def land_pages(*pages):
        pq.write_table(pa.Table.from_pylist(list(pages), schema=PAGE_SCHEMA), landing / f"{pages[0]['page_id']}.parquet")
        profiles = {r.name: (r.tags, r.advisors) for r in streams.company_profile_stream(spark, str(landing), state + "-p", names).collect()}
        return _mentions(streams.company_mentions_stream(spark, str(landing), state, names)), profiles

    got, profiles = land_pages(article(5, "one", 1, "chips", "Acme", "chips", "Bolt", "Acme"), article(6, "two", 2, "Cog", "Best投顧", "Best投顧"), article(7, "three", 3, "趨勢分析", "Bolt"))
    first = {("one", k): (n, "2023-02-01", ("chips",), ()) for k, n in ((1, "Acme"), (3, "Bolt"), (4, "Acme"))}
    assert got == {**first, ("two", 0): ("Cog", "2023-02-02", (), ("Best投顧",))}
    assert profiles == {"Acme": (["old", "chips"], []), "Bolt": (["old", "chips"], []), "Cog": (["old"], ["Best投顧"] * 2)}
    buckets = {f: f.stat().st_mtime_ns for f in (tmp_path / "state-p" / "tables" / "company_profiles").rglob("*.parquet")}
    # An older fetch of one article changes nothing; the other lands again without tags.
    got, profiles = land_pages(article(4, "one", 1, "Cog"), article(8, "two", 2))
    assert got == first and profiles["Cog"] == (["old"], []) and profiles["Acme"] == (["old", "chips"], [])
    after = {f: f.stat().st_mtime_ns for f in (tmp_path / "state-p" / "tables" / "company_profiles").rglob("*.parquet")}
    assert {f.parent for f in buckets if after.get(f) != buckets[f]} == {next(f.parent for f in after if f not in buckets and "bucket=" in str(f))}


def test_mention_stream_restart_and_replay_equal_one_batch(spark, sf01, tmp_path):
    from marketframe.plans import news

    table = pq.read_table(table_path(sf01, "landed_pages")).sort_by("seq")
    landing, state, n = str(tmp_path / "landing"), str(tmp_path / "state"), table.num_rows
    os.makedirs(landing)
    base = news.profiles(spark, sf01)
    land(table, landing, n // 3, n)
    streams.company_mentions_stream(spark, landing, state, base)
    land(table, landing, 0, n // 2)
    got = _mentions(streams.company_mentions_stream(spark, landing, state, base))
    want = {}
    companies = {r.name for r in base.select("name").collect()}
    for a in news.news_ingest(spark, sf01).collect():
        kind = {t: "c" if t in companies else "a" if "投顧" in t else "t" for t in a.tags}
        lists = [tuple(dict.fromkeys(t for t in a.tags if kind[t] == k)) for k in "ta"]
        want.update({(a.headline, k): (t, str(a.date), *lists) for k, t in enumerate(a.tags) if kind[t] == "c" and "趨勢分析" not in a.tags})
    assert got == want and want


def test_empty_inboxes_give_empty_tables(spark, tmp_path):
    base = spark.createDataFrame([("Acme", [], [], [])], "name string, tags array<string>, advisors array<string>, advised_times array<date>")
    (tmp_path / "landing").mkdir()
    for k, (stream, *more) in enumerate([(streams.quote_feed_stream,), (streams.broker_pages_stream,), (streams.filing_inbox_stream,),
                                         (streams.company_mentions_stream, base)]):
        assert stream(spark, str(tmp_path / "landing"), str(tmp_path / f"state{k}"), *more).count() == 0
    assert streams.company_profile_stream(spark, str(tmp_path / "landing"), str(tmp_path / "state"), base).count() == 1
