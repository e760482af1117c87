"""Content operators: reference SQL, brute-force checks and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from civicops.operators import content as C
from civicops.plans import content as P
from tests.compare import assert_same

ORACLES = [
    ("post_status_sets", P.POST_STATUS_SETS_SQL), ("post_keyword_search", P.POST_KEYWORD_SEARCH_SQL),
    ("post_with_author", P.POST_WITH_AUTHOR_SQL), ("posts_in_categories", P.POSTS_IN_CATEGORIES_SQL),
    ("top_posts", P.TOP_POSTS_SQL), ("post_page", P.POST_PAGE_SQL), ("named_selections", P.NAMED_SELECTIONS_SQL),
    ("post_asset_urls", P.POST_ASSET_URLS_SQL), ("account_public_copy", P.ACCOUNT_PUBLIC_COPY_SQL),
    ("account_format_audit", P.ACCOUNT_FORMAT_AUDIT_SQL), ("permission_audit", P.PERMISSION_AUDIT_SQL),
    ("content_activity_summary", P.CONTENT_ACTIVITY_SUMMARY_SQL), ("comment_daily_trend", P.COMMENT_DAILY_TREND_SQL),
    ("broadcast_audience", P.BROADCAST_AUDIENCE_SQL), ("post_visible_to_viewer", P.POST_VISIBLE_TO_VIEWER_SQL),
    ("post_viewer_flags", P.POST_VIEWER_FLAGS_SQL), ("unified_search", P.UNIFIED_SEARCH_SQL),
    ("comment_notifications", P.COMMENT_NOTIFICATIONS_SQL), ("post_daily_trend", P.POST_DAILY_TREND_SQL),
    ("account_validation_quarantine", P.ACCOUNT_VALIDATION_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), odd, sql)


class _Images(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found = []

    def handle_starttag(self, tag, attrs):
        if tag == "img":
            src = dict(attrs).get("src")
            if src is not None:
                self.found.append((self.getpos(), src.lower()))


def images_by_parser(text: str) -> list[str]:
    """Reference extraction: the standard HTML parser for tags, a regex for markdown images."""
    text = re.sub(r"(?s)<!--.*?-->", "", text)
    parser = _Images()
    parser.feed(text)
    lines = text.split("\n")
    offsets = [0]
    for line in lines:
        offsets.append(offsets[-1] + len(line) + 1)
    found = [(offsets[ln - 1] + col, src) for (ln, col), src in parser.found]
    found += [(m.start(), m.group(1).lower()) for m in re.finditer(r"!\[[^\]]*\]\(\s*([^)\s]*)", text)]
    return [s for _, s in sorted(found)]


def test_image_extract_matches_html_parser(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("post_id", "content")
    got = {}
    for r in P.post_image_extract(spark, sf001).collect():
        got.setdefault(r["post_id"], []).append((r["position"], r["src"]))
    for r in posts.collect():
        expect = images_by_parser(r["content"])
        assert [s for _, s in sorted(got.get(r["post_id"], []))] == expect


def test_image_extract_example(spark):
    # Made-up content with an image inside an HTML comment.
    df = spark.createDataFrame([("p", '<IMG SRC="/A.png"><!-- <img src="b"> --> ![x](/M.PNG)')], "post_id string, content string")
    got = [(r["position"], r["src"]) for r in C.extract_images(df, "post_id", "content").collect()]
    assert got == [(1, "/a.png"), (2, "/m.png")]


def test_paginate_edges(spark):
    df = spark.range(21).withColumnRenamed("id", "k")
    page = C.paginate(df, [F.col("k").asc()], 3, 10).collect()
    assert len(page) == 1 and page[0]["position"] == 21 and page[0]["page_total"] == 3 and page[0]["data_total"] == 21
    assert C.paginate(df, [F.col("k").asc()], 4, 10).count() == 0
    with pytest.raises(ValueError):
        C.paginate(df, [F.col("k").asc()], 1, 31)


def test_prepare_posts_rules(spark):
    # Made-up posts covering each limit rule.
    rows = [("a", "  Title　", "<p>Hello</p>  ", [" x ", "x", "", "y"], [{"key": "k1"}]),
            ("b", "t" * 51, "c", None, []),
            ("c", "t", "c", ["1", "2", "3", "4", "5", "6"], []),
            ("d", "t", "c", ["abcdefghijk"], [])]
    df = spark.createDataFrame(rows, "post_id string, title string, content string, tags array<string>, "
                                     "imgs array<struct<key:string>>")
    got = {r["post_id"]: r for r in C.prepare_posts(df).collect()}
    assert got["a"]["title"] == "Title" and got["a"]["brief"] == "Hello" and got["a"]["word_num"] == 5
    assert got["a"]["tags"] == ["x", "y"] and got["a"]["cover_key"] == "k1" and got["a"]["ok"]
    assert got["b"]["reason"] == "title_too_long" and got["b"]["tags"] == []
    assert got["c"]["reason"] == "too_many_tags"
    assert got["d"]["reason"] == "tag_too_long"


def test_rule_screen_anchoring(spark):
    # Made-up comments; only the first branch of an alternation is anchored at the start.
    comments = spark.createDataFrame([("1", "u", "river bank"), ("2", "u", "a river"), ("3", "u", "xx理"),
                                      ("4", "staff", "river")], "comment_id string, user_id string, content string")
    accounts = spark.createDataFrame([("staff", "r_admin")], "user_id string, role_id string")
    got = {(r["comment_id"], r["rule"]) for r in C.rule_screen(comments, accounts, ["river.*", "的.*|.*理"]).collect()}
    assert got == {("1", "river.*"), ("3", "的.*|.*理")}


def test_visible_to_viewer(spark, sf001):
    out = P.post_visible_to_viewer(spark, sf001)
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    viewer = P.default_viewer(posts, spark.read.parquet(f"{sf001}/accounts.parquet"))
    issued = posts.where("issued = 1 and is_delete = 0 and audit_score < 99").count()
    own_live_unissued = posts.where(f"user_id = '{viewer}' and is_delete = 0 and not (issued = 1 and audit_score < 99)").count()
    assert out.count() == issued + own_live_unissued
    assert out.count() == out.select("post_id").distinct().count()


def test_daily_trend_gap_rule(spark):
    from civicops.operators.reports import daily_trend
    # Made-up comments: two on the 8th, window of 3 days before 10 January.
    t = dt.datetime
    df = spark.createDataFrame([(t(2026, 1, 8, 1),), (t(2026, 1, 8, 2),), (t(2026, 1, 1),)], "issue_time timestamp")
    got = {r["day"]: r["num"] for r in daily_trend(df, "issue_time", "2026-01-10 12:00:00", 3).collect()}
    assert got == {dt.date(2026, 1, 7): 0, dt.date(2026, 1, 8): 2}


def test_orphan_uploads_match_plain_search(spark):
    # Made-up uploads of two owners: long and short keys, one in upper case, one inside a longer word, one missing.
    keys = ["img/ab12-0.jpg", "img/ab12-1.jpg", "a.png", "b", "IMG/Cd34.PNG", "-x-", "", None, "img/zz99.jpg"]
    texts = ["see img/AB12-0.jpg here", "xa.pngx and img/cd34.png", "ab12-1.jpg only", "-x- img/zz99.jpeg"]
    posts = [(f"p{i}", "u" if i % 3 else "v", texts[i % len(texts)], keys[i % len(keys):][:2]) for i in range(18)]
    df = spark.createDataFrame([(p, u, t, [(k,) for k in ks]) for p, u, t, ks in posts],
                               "post_id string, user_id string, content string, imgs array<struct<key: string>>")
    expect = sorted((u, p, str(k), k is None or not any(k.lower() in t.lower() for _, o, t, _ in posts if o == u))
                    for p, u, _, ks in posts for k in ks)
    assert sorted((r["owner_id"], r["post_id"], str(r["key"]), r["orphan"]) for r in C.orphan_uploads(df).collect()) == expect


def test_short_upload_keys_meet_few_texts(spark):
    # Made-up posts of one owner: all speak of png files, one names the upload.
    texts = [f"photo {i} as png, see b.png or \U0001f600{i}" for i in range(400)] + ["here: A.PNG", None, "x\ny"]
    keys = ["a.png", "c.png", "\U0001f6007", "\n", "q", ".*", "x\ny"]
    df = spark.createDataFrame([(f"p{i}", "u", t, [(k,) for k in keys] if i == 0 else None) for i, t in enumerate(texts)],
                               "post_id string, user_id string, content string, imgs array<struct<key: string>>")
    found = {r["key"]: r["orphan"] for r in C.orphan_uploads(df).collect()}
    assert found == {k: not any(k in t.lower() for t in texts if t) for k in keys}
    own = df.select(F.col("user_id").alias("t_owner"), F.col("post_id").alias("t_post"), F.lower("content").alias("t_text"))
    pairs = C._texts_with_grams(spark.createDataFrame([("u", "a.png"), ("u", "c.png")], "owner_id string, key string"), own).collect()
    assert [tuple(r) for r in pairs] == [("u", "a.png", "p400")]


def test_fixed_words_of_rules():
    cases = {"river.*": ["river"], ".*market signal.*": ["market signal"], "的.*|.*理": None, "abc|.*defg": ["abc", "defg"], "colou?r": ["colo"],
             "ab+cde": ["cde"], "x{2}yzzy": ["yzzy"], "[abc]word": ["word"], "(a|b)word": ["word"], "((a)|b)word": None, "(?i)word": None,
             r"a\.b\dcde": ["a.b"], r"\Qabc": None, ".*": None, "": None, "abc|": None}
    assert {r: C.fixed_words(r) for r in cases} == cases


def test_many_rules_equal_trying_each(spark):
    # Made-up comments and 10,000 rules, some of them without a fixed word.
    texts = [f"buy item{i % 700} now" + "!" * (i % 3) for i in range(900)] + [None, "", "a\nitem3 x", "ITEM5", "zz", "line\nend"]
    rules = [f".*item{i}[ !].*" for i in range(9_900)] + [f"buy item{i}1? now|zz{i}" for i in range(60)] + [
        "z.", ".*", "", "(?i).*item5", "a.item3 x", r"line\nend|item3 x"] + [f".{{{i}}}" for i in range(14, 40)]
    comments = spark.createDataFrame([(f"c{i}", "u", t) for i, t in enumerate(texts)], "comment_id string, user_id string, content string")
    accounts = spark.createDataFrame([("staff", "r_admin")], "user_id string, role_id string")
    python = [(r, re.compile(f"^{r}$" if not r.startswith("(?i)") else f"(?i)^{r[4:]}$")) for r in rules]
    expect = {(f"c{i}", r) for i, t in enumerate(texts) if t is not None for r, p in python if p.search(t)}
    found = [tuple(r) for r in C.rule_screen(comments, accounts, rules).collect()]
    assert len(found) == len(set(found)) and set(found) == expect and len({r for _, r in found}) > 700


def test_rules_find_the_same_without_needless_wildcards(spark):
    assert C.rule_pattern("spam.*|.*offer|.*.*win.*") == "(?d)^spam.*|offer|win.*$"
    kept = [".*offer.*", "a|.*?b", "a|.*+b", "(a|.*b)c", "[|.*]x", r"a\|.*b"]
    assert [C.rule_pattern(r) for r in kept] == [f"(?d)^{r}$" for r in kept]
    # Made-up comments; one comes twice, and one has no author.
    texts = ["", None, "an offer", "offer\n", "spam\noffer here", "\nb", "ab", "a b\r", "|.*b", "x", "win a\nc", "\U0001f600b"]
    rows = [(f"c{i}", "u" if i % 2 else None, t) for i, t in enumerate(texts)]
    comments = spark.createDataFrame([*rows, rows[2]], "comment_id string, user_id string, content string")
    accounts = spark.createDataFrame([("staff", "r_admin"), (None, "r_admin")], "user_id string, role_id string")
    rules = ["spam.*|.*offer|.*.*win.*", "x|.*", "|.*b", "a|.*^.b|c", "c|.*.b$", *kept]
    expect = sorted((r["comment_id"], rule) for rule in rules for r in comments.where(F.col("content").rlike(f"(?d)^{rule}$")).collect())
    assert sorted(tuple(r) for r in C.rule_screen(comments, accounts, rules).collect()) == expect


def test_only_comments_with_a_hit_are_checked_for_staff(spark):
    # Made-up comments. The patterns must stand below the join, on the side of the comments.
    comments = spark.createDataFrame([("c1", "u", "spam here"), ("c2", "staff", "spam"), ("c3", None, "spam"), ("c4", "u", None), ("c5", "u", "")],
                                     "comment_id string, user_id string, content string")
    accounts = spark.createDataFrame([("staff", "r_admin"), ("u", "r_user")], "user_id string, role_id string")
    found = C.rule_screen(comments, accounts, ["spam.*", ".*here"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan.partition("Join LeftAnti")[2]
    assert sorted(map(tuple, found.collect())) == [("c1", ".*here"), ("c1", "spam.*"), ("c3", "spam.*")]
    assert C.rule_screen(comments, accounts, []).count() == 0
