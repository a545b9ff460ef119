"""Damaged archives, broken markup and missing keys. All content is made up for the tests."""

import io
import zipfile

from marketframe.operators.upsert import append_new_keys
from marketframe.plans.news import profile_updates
from marketframe.sources.archives import list_members, unreadable_archives
from marketframe.sources.markup import parse_html


def _archive(compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", compression) as z:
        z.writestr("a.html", "some text " * 200)
    return out.getvalue()


def test_damaged_and_encrypted_archives_give_no_members_and_are_reported(spark):
    whole = _archive()
    damaged = bytearray(whole)
    damaged[40:60] = bytes(20)
    encrypted = bytearray(whole)
    encrypted[6] |= 1
    encrypted[whole.index(b"PK\x01\x02") + 8] |= 1
    others = [bytearray(_archive(c)) for c in (zipfile.ZIP_STORED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)]
    for content in others:
        content[48:60] = bytes(12)
    rows = [(k, f"{k}.zip", None, bytes(content)) for k, content in enumerate((whole, damaged, encrypted, *others))]
    archives = spark.createDataFrame(rows, "archive_id long, path string, landed_at timestamp, content binary")
    assert [r.archive_id for r in list_members(archives).collect()] == [0]
    assert sorted(r.archive_id for r in unreadable_archives(archives).collect()) == [1, 2, 3, 4, 5]


def test_first_write_wins_for_null_keys_too(spark):
    rows = spark.createDataFrame([(None, "d", 1), ("x", "d", 2)], "k string, d string, v int")
    assert append_new_keys(rows, rows, ["k", "d"], ["v"]).count() == 2


def test_bare_less_than_sign_stays_in_its_text_node():
    node = parse_html("<p>EPS < 1 and P&L</p>").children[0]
    assert node.children == ["EPS < 1 and P&L"]


def test_undated_articles_count_for_profiles(spark):
    mentions = spark.createDataFrame([("h", None, "Acme", ["chips"], [])],
                                     "headline string, date date, name string, topics array<string>, advisors array<string>")
    stored = spark.createDataFrame([("Acme", ["old"], [], [])], "name string, tags array<string>, advisors array<string>, advised_times array<date>")
    assert profile_updates(mentions, stored).first().tags == ["old", "chips"]
