"""Company profiles against a plain-Python reading of the profile rules,
built on the plain reading of the stored news."""

import os

import pyarrow.parquet as pq
import pytest

from marketframe.plans import news
from marketframe.sources.tables import table_path

from test_news_plain import plain_news


def last(items, n=20):
    return items[-n:]


def plain_profiles(folder):
    stored = pq.read_table(table_path(folder, "profile_store")).to_pylist()
    names = {p["name"] for p in stored}
    topics, advised = {}, {}
    for headline, date, tags, _, _ in plain_news(folder):
        if "趨勢分析" in tags:
            continue
        kinds = ["company" if t in names else "advisor" if "投顧" in t else "topic" for t in tags]
        named = {t for t, k in zip(tags, kinds) if k == "company"}
        has_advisor = "advisor" in kinds
        for pos, (tag, kind) in enumerate(zip(tags, kinds)):
            order = (date is not None, date, headline, pos)
            for company in named:
                if kind == "topic" and not has_advisor:
                    topics.setdefault(company, []).append((order, tag))
                elif kind == "advisor":
                    advised.setdefault(company, []).append((order, tag, date))
    out = []
    for p in stored:
        name, tags, advisors, times = p["name"], list(p["tags"]), list(p["advisors"]), list(p["advised_times"])
        if name in topics:
            seen = {}
            for _, tag in sorted(topics[name]):
                seen.setdefault(tag, None)
            tags = list(dict.fromkeys(tags + list(seen)))
        if name in advised:
            entries = sorted(advised[name])
            advisors = last(advisors + [t for _, t, _ in entries])
            times = last(times + [d for _, _, d in entries])
        out.append((name, tuple(tags), tuple(advisors), tuple(times)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_profiles_match_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = sorted(((r.name, tuple(r.tags), tuple(r.advisors), tuple(r.advised_times))
                  for r in news.company_profiles_build(spark, folder).collect()), key=repr)
    assert got == plain_profiles(folder)
