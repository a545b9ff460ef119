"""News: listing pages to article URLs, landed articles to a keyed news table,
and company profiles built from the articles' tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.dates import SLASHED, parse_date
from marketframe.functions.text import trim_ws
from marketframe.operators.upsert import keyed_upsert, pick_per_key
from marketframe.sources.pages import ARTICLE_FIELDS, article_layout, select_step
from marketframe.sources.tables import landed_pages, read_table

ARTICLE_URL = "https://news.finmedia.example/news/id/%s"
LISTING_SCHEMA = "items STRUCT<last_page: BIGINT, data: ARRAY<STRUCT<newsId: STRING>>>"
# Tag that marks an article as noise for profiles, and the part that marks an advisor.
NOISE_TAG = "趨勢分析"
ADVISOR_PART = "投顧"
# How many advisors and advised dates a profile keeps.
PROFILE_HISTORY = 20
NEWS_COLUMNS = ["headline", "date", "tags", "content", "url"]


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    pages = landed_pages(spark, folder, "news_listing", columns=("page_id", "url", "seq", "body"))
    return pages.select("page_id", "url", "seq",
                        F.from_json(F.col("body").cast("string"), LISTING_SCHEMA).alias("j"))


# DuckDB SQL over landed_pages: the listing JSON of each good listing fetch.
_LISTINGS_SQL = """
SELECT page_id, url, seq,
       json_transform(text, '{"items": {"last_page": "BIGINT", "data": [{"newsId": "VARCHAR"}]}}') AS j
FROM (SELECT page_id, url, seq, decode(body) AS text FROM landed_pages
      WHERE source = 'news_listing' AND status = 200 AND body IS NOT NULL)
WHERE json_valid(text)
"""
# The page URLs 1..last_page of every listing response.
NEWS_LISTING_PAGES_SQL = f"""
WITH l AS ({_LISTINGS_SQL}), n AS (
  SELECT page_id, url, CAST(unnest(generate_series(1, j.items.last_page)) AS INTEGER) AS n
  FROM l WHERE j.items.last_page >= 1
)
SELECT page_id, n,
       CASE WHEN regexp_matches(url, '[?&]page=')
            THEN regexp_replace(url, '([?&])page=[^&]*', '\\1page=' || n)
            ELSE url || CASE WHEN contains(url, '?') THEN '&' ELSE '?' END || 'page=' || n END AS page_url
FROM n
"""
# The distinct article URLs with the listing and position that first named each.
NEWS_URL_PLAN_SQL = f"""
WITH l AS ({_LISTINGS_SQL}), items AS (
  SELECT seq, unnest(generate_series(0, len(j.items.data) - 1)) AS pos, j.items.data AS data FROM l
), named AS (
  SELECT 'https://news.finmedia.example/news/id/' || data[pos + 1].newsId AS url, seq, CAST(pos AS INTEGER) AS pos
  FROM items WHERE data[pos + 1].newsId IS NOT NULL
)
SELECT url, seq AS first_seq, pos AS first_pos FROM named
QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq, pos) = 1
"""


def news_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each listing response, the page URLs 1 to its last page."""
    lp = F.col("j.items.last_page").try_cast("int")
    listing = _listings(spark, folder).filter(lp.isNotNull() & (lp >= 1))
    pages = listing.select("page_id", "url", F.explode(F.sequence(F.lit(1), lp)).alias("n"))
    has_page = F.col("url").rlike(r"[?&]page=")
    page_url = F.when(has_page, F.regexp_replace(
        "url", r"([?&])page=[^&]*", F.concat(F.lit("$1page="), F.col("n").cast("string")))).otherwise(
        F.concat(F.col("url"), F.when(F.col("url").contains("?"), F.lit("&")).otherwise(F.lit("?")),
                 F.lit("page="), F.col("n").cast("string")))
    return pages.select("page_id", F.col("n").cast("int").alias("n"), page_url.alias("page_url"))


# Listing API of the news site and the width of one listing window (30 days).
LISTING_API = "https://api.finmedia.example/api/v2/content/news_list"
WINDOW_SECONDS = 30 * 86400
LISTING_PAGE_SIZE = 30


def backfill_windows(ranges: DataFrame, clip: bool = False) -> DataFrame:
    """Listing windows that cover each range, going backwards from its newer end.

    ``ranges`` has ``newer`` and ``older`` bounds in epoch seconds. Windows are
    ``WINDOW_SECONDS`` wide and end at ``newer``, ``newer - WINDOW_SECONDS``, ...
    for as long as that end is after ``older``; a range whose newer bound is
    not after its older one gives none. The last window reaches past ``older``
    unless ``clip`` cuts it there.
    """
    newer, older = F.col("newer").cast("long"), F.col("older").cast("long")
    ends = F.when(newer > older, F.sequence(newer, older + 1, F.lit(-WINDOW_SECONDS).cast("long"))) \
        .otherwise(F.array().cast("array<bigint>"))
    windows = ranges.select("*", F.posexplode(ends).alias("window_no", "end_at"))
    start = F.col("end_at") - F.lit(WINDOW_SECONDS)
    if clip:
        start = F.greatest(start, older)
    return windows.select("*", start.alias("start_at")).drop("newer", "older")


# DuckDB SQL over landed_pages stating the backfill windows over the span of the landed listings.
NEWS_BACKFILL_PLAN_SQL = f"""
WITH l AS (
  SELECT TRY_CAST(regexp_extract(url, '[?&]startAt=([^&#]*)', 1) AS BIGINT) AS start_at,
         TRY_CAST(regexp_extract(url, '[?&]endAt=([^&#]*)', 1) AS BIGINT) AS end_at,
         coalesce(status = 200, false) AND body IS NOT NULL AS ok
  FROM landed_pages WHERE source = 'news_listing'
), span AS (SELECT max(end_at) AS newer, min(start_at) AS older FROM l),
w AS (
  SELECT CAST(n AS INTEGER) AS window_no, newer - n * {WINDOW_SECONDS} AS end_at
  FROM span, range(0, CAST(ceil((newer - older) / {WINDOW_SECONDS}) AS BIGINT)) AS t(n)
  WHERE newer > older
)
SELECT window_no, end_at - {WINDOW_SECONDS} AS start_at, end_at,
       '{LISTING_API}?limit={LISTING_PAGE_SIZE}&page=1&startAt=' || (end_at - {WINDOW_SECONDS}) || '&endAt=' || end_at AS url,
       EXISTS (SELECT 1 FROM l WHERE l.ok AND l.start_at = w.end_at - {WINDOW_SECONDS} AND l.end_at = w.end_at) AS landed
FROM w
"""


def news_backfill_plan(spark: SparkSession, folder: str, newer: str | None = None, older: str | None = None,
                       clip: bool = False) -> DataFrame:
    """The listing windows needed to cover a period, newest first, and whether
    each window's listing has already landed.

    ``newer`` and ``older`` are dates (midnight in Taipei). Left out, they are
    the newest window end and the oldest window start of the listings landed so
    far. A window has landed when a listing of exactly those bounds was
    fetched with status 200 and a body. ``url`` is the window's first page.
    """
    from marketframe.functions.dates import epoch_seconds, url_param

    listings = landed_pages(spark, folder, "news_listing", good_only=False,
                            columns=("url", "status", "body")).select(
        url_param(F.col("url"), "startAt").try_cast("long").alias("start_at"),
        url_param(F.col("url"), "endAt").try_cast("long").alias("end_at"),
        ((F.col("status") == 200) & F.col("body").isNotNull()).alias("ok"))
    bounds = listings.agg(F.max("end_at").alias("newer"), F.min("start_at").alias("older"))
    if newer is not None:
        bounds = bounds.withColumn("newer", epoch_seconds(F.lit(newer).cast("date")))
    if older is not None:
        bounds = bounds.withColumn("older", epoch_seconds(F.lit(older).cast("date")))
    windows = backfill_windows(bounds, clip)
    landed = (listings.filter(F.col("ok") & F.col("start_at").isNotNull() & F.col("end_at").isNotNull())
              .select("start_at", "end_at").distinct().withColumn("landed", F.lit(True)))
    url = F.format_string(LISTING_API + "?limit=%d&page=1&startAt=%d&endAt=%d",
                          F.lit(LISTING_PAGE_SIZE), F.col("start_at"), F.col("end_at"))
    return (windows.join(landed, ["start_at", "end_at"], "left")
            .select(F.col("window_no").cast("int").alias("window_no"), "start_at", "end_at", url.alias("url"),
                    F.coalesce(F.col("landed"), F.lit(False)).alias("landed")))


def news_url_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct article URLs named by the listings, with the seq of the first
    listing naming each and its position there."""
    items = _listings(spark, folder).select(
        "seq", F.posexplode(F.coalesce(F.col("j.items.data"), F.array())).alias("pos", "item"))
    named = items.filter(F.col("item.newsId").isNotNull()).select(
        F.format_string(ARTICLE_URL, F.col("item.newsId")).alias("url"), "seq", "pos")
    first = named.groupBy("url").agg(F.min(F.struct("seq", "pos")).alias("f"))
    return first.select("url", F.col("f.seq").alias("first_seq"), F.col("f.pos").cast("int").alias("first_pos"))


def parse_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed article with its fields, before one is kept per headline."""
    return articles_of(landed_pages(spark, folder, "news_article", columns=("page_id", "url", "seq", "body")))


def articles_of(pages: DataFrame) -> DataFrame:
    """Article fields of good article fetches (page_id, url, seq, body);
    pages without a headline are dropped."""
    sel = select_step(pages, article_layout, ARTICLE_FIELDS, keep=["page_id", "url", "seq"])
    date_token = F.split(trim_ws(F.col("time_text")), " ", 2).getItem(0)
    return sel.select(
        "page_id", "url", "seq",
        trim_ws(F.col("headline")).alias("headline"),
        parse_date(date_token, SLASHED).alias("date"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        F.slice(F.coalesce(F.col("p_nodes"), F.array().cast("array<string>")), 5, 1 << 30).alias("content"),
    ).filter(F.col("headline").isNotNull() & (F.col("headline") != ""))


def news_ingest(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """One article per headline, the latest fetch winning, upserted into the
    stored news by headline."""
    latest = pick_per_key(parse_articles(spark, folder), ["headline"], ["seq"], last=True,
                          columns=["date", "tags", "content", "url", "seq"])
    out = latest.select(*NEWS_COLUMNS)
    return out if stored is None else keyed_upsert(stored, out, ["headline"])


def news_export(spark: SparkSession, folder: str) -> DataFrame:
    """Stored news with tags joined by ``|`` and body nodes joined by U+0008."""
    news = news_ingest(spark, folder)
    return news.select("headline", "date", F.array_join("tags", "|").alias("tags"),
                       F.array_join("content", "\u0008").alias("content"))


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_store", ["name", "tags", "advisors", "advised_times"])


def company_names(names: DataFrame) -> DataFrame:
    """The known company names as (tag, is_company), one row per name."""
    return names.select(F.col("name").alias("tag")).distinct().withColumn("is_company", F.lit(True))


def classify_tags(news: DataFrame, names: DataFrame, companies: DataFrame | None = None) -> DataFrame:
    """Each tag position of each article as company, advisor or topic; company
    wins. ``noise`` marks articles tagged exactly with the noise marker.
    ``companies`` is :func:`company_names` of ``names`` when already built."""
    tags = news.select("headline", "date",
                       F.coalesce(F.array_contains("tags", NOISE_TAG), F.lit(False)).alias("noise"),
                       F.posexplode("tags").alias("pos", "tag"))
    companies = company_names(names) if companies is None else companies
    joined = tags.join(companies, "tag", "left")
    kind = (F.when(F.coalesce(F.col("is_company"), F.lit(False)), F.lit("company"))
            .when(F.col("tag").contains(ADVISOR_PART), F.lit("advisor"))
            .otherwise(F.lit("topic")))
    return joined.select("headline", "date", F.col("pos").cast("int").alias("pos"), "tag", kind.alias("kind"),
                         "noise")


def tag_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag of every stored article classified as company, advisor or topic."""
    return classify_tags(news_ingest(spark, folder), profiles(spark, folder)).select(
        "headline", "pos", "tag", "kind", "noise")


def article_mentions(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per article of ``articles`` (headline, date, seq, tags): its company tags (pos, name) and, in order of their
    positions, its topic and advisor tags. All three are empty for noise articles and articles without tags.

    ``companies`` are the :func:`company_names`. Every article has few tags, so they are gathered again after the lookup.
    """
    tags = articles.select("headline", "date", "seq", F.posexplode_outer(F.when(~F.array_contains("tags", NOISE_TAG), F.col("tags"))).alias("pos", "tag"))
    known = F.coalesce(F.col("is_company"), F.lit(False))
    kind = F.when(known, F.lit("company")).when(F.col("tag").contains(ADVISOR_PART), F.lit("advisor")).otherwise(F.lit("topic"))
    gathered = (tags.join(companies, "tag", "left").groupBy("headline", "date", "seq")
                .agg(F.array_sort(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct(F.col("pos").cast("int").alias("pos"), "tag", kind.alias("kind"))))).alias("tags")))

    def of_kind(name: str) -> Column:
        return F.filter("tags", lambda t: t["kind"] == name)

    return gathered.select(
        "headline", "date", "seq", F.transform(of_kind("company"), lambda t: F.struct(t["pos"].alias("pos"), t["tag"].alias("name"))).alias("companies"),
        F.transform(of_kind("topic"), lambda t: t["tag"]).alias("topics"), F.transform(of_kind("advisor"), lambda t: t["tag"]).alias("advisors"))


def company_mentions_of(by_article: DataFrame) -> DataFrame:
    """One row per company tag of the :func:`article_mentions`, with the article's topics and advisors."""
    return by_article.select("headline", "date", "topics", "advisors", F.inline("companies")).select(
        "headline", "pos", "name", "date", "topics", "advisors")


def profile_updates(mentions: DataFrame, stored: DataFrame) -> DataFrame:
    """Profiles after applying company ``mentions`` (headline, name, date, topics, advisors) to ``stored``.

    An article without advisor tags adds its topics to each company it names (stored tags first, then new topics in
    first-seen order, each once). An article with advisor tags appends its advisors, and its date once per advisor, to each
    company it names; both lists keep their last 20. Only stored companies are updated.
    """
    once = mentions.dropDuplicates(["headline", "name"])  # an article counts once for a company it names twice
    order = F.struct("date", "headline", "pos")
    topics = (once.filter(F.size("advisors") == 0).select("name", "date", "headline", F.posexplode("topics").alias("pos", "tag"))
              .groupBy("name", "tag").agg(F.min(order).alias("o"))
              .groupBy("name").agg(F.array_sort(F.collect_list(F.struct("o", "tag"))).alias("t"))
              .select("name", F.transform("t", lambda x: x["tag"]).alias("new_tags")))

    adv = once.select("name", "date", "headline", F.posexplode("advisors").alias("pos", "tag")).select("name", "tag", "date", order.alias("o"))
    # Only the last 20 per company can survive, so keep those before gathering;
    # the limit is applied per task before the shuffle as well.
    recent = adv.withColumn("rn", F.row_number().over(Window.partitionBy("name").orderBy(F.col("o").desc()))) \
        .filter(F.col("rn") <= PROFILE_HISTORY)
    advisors = (recent.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("o", "tag", "date"))).alias("a"))
                .select("name", F.transform("a", lambda x: x["tag"]).alias("new_advisors"),
                        F.transform("a", lambda x: x["date"]).alias("new_dates")))

    def last_n(arr):
        return F.slice(arr, F.greatest(F.size(arr) - PROFILE_HISTORY + 1, F.lit(1)), PROFILE_HISTORY)

    out = stored.join(topics, "name", "left").join(advisors, "name", "left")
    return out.select(
        "name",
        F.when(F.col("new_tags").isNull(), F.col("tags"))
        .otherwise(F.array_distinct(F.concat(F.coalesce("tags", F.array().cast("array<string>")), "new_tags")))
        .alias("tags"),
        F.when(F.col("new_advisors").isNull(), F.col("advisors"))
        .otherwise(last_n(F.concat(F.coalesce("advisors", F.array().cast("array<string>")), "new_advisors")))
        .alias("advisors"),
        F.when(F.col("new_dates").isNull(), F.col("advised_times"))
        .otherwise(last_n(F.concat(F.coalesce("advised_times", F.array().cast("array<date>")), "new_dates")))
        .alias("advised_times"))


def company_profiles_build(spark: SparkSession, folder: str) -> DataFrame:
    """Company profiles updated from every stored article's tags."""
    stored = profiles(spark, folder)
    articles = pick_per_key(parse_articles(spark, folder), ["headline"], ["seq"], columns=["date", "tags", "seq"])
    return profile_updates(company_mentions_of(article_mentions(articles, company_names(stored))), stored)


# DuckDB SQL over profile_store stating the reset profiles.
PROFILE_BULK_RESET_SQL = """
SELECT name, CAST([] AS VARCHAR[]) AS tags, CAST([] AS VARCHAR[]) AS advisors, CAST([] AS DATE[]) AS advised_times
FROM profile_store
"""


def profile_bulk_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile with its three lists reset to empty arrays."""
    return profiles(spark, folder).select(
        "name", F.array().cast(T.ArrayType(T.StringType())).alias("tags"),
        F.array().cast(T.ArrayType(T.StringType())).alias("advisors"),
        F.array().cast(T.ArrayType(T.DateType())).alias("advised_times"))


def append_to_profile(stored: DataFrame, name: str, column: str, value) -> DataFrame:
    """Append ``value`` to list ``column`` of the profile called ``name``."""
    return stored.withColumn(column, F.when(F.col("name") == name, F.array_append(column, F.lit(value)))
                             .otherwise(F.col(column)))
