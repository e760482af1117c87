"""Content-platform operators: status sets, search, visibility, listing, paging and preparation.

Scalar parameters (a viewer id, a page number, a pattern) stay on the driver;
table data never does. Totals for paging are one aggregate each, computed by
Spark and returned as a scalar.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicops.functions.status import DEFAULT_THRESHOLD, is_issued, matching_statuses, status_predicate
from civicops.functions.text import any_element_matches, contains_match, mask_phone, plain_text, strip_ws

ADMIN_ROLES = ("r_admin", "r_root")
STAFF_ROLES = ("r_editor", "r_admin", "r_root")
MAX_PER_PAGE = 30
#: What separates the words of an upload key and of a lower-cased text.
WORD_BREAK = "[^a-z0-9]+"


def status_sets(posts: DataFrame, comments: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per (entity, item, status) the item satisfies; statuses overlap."""
    p = posts.select(F.lit("post").alias("entity"), F.col("post_id").alias("item_id"),
                     F.explode(matching_statuses("post", threshold)).alias("status"))
    c = comments.select(F.lit("comment").alias("entity"), F.col("comment_id").alias("item_id"),
                        F.explode(matching_statuses("comment", threshold)).alias("status"))
    return p.unionByName(c)


def keyword_match(pattern: str, columns: Sequence[str], array_columns: Sequence[str] = (),
                  ignore_case: bool = True) -> Column:
    """Unanchored match of ``pattern`` in any text column or any element of an array column."""
    tests = [contains_match(F.col(c), pattern, ignore_case) for c in columns]
    tests += [any_element_matches(F.col(c), pattern, ignore_case) for c in array_columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def keyword_search(posts: DataFrame, pattern: str, status: str = "is_issued",
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Posts in ``status`` whose title, content, category or any tag matches ``pattern``."""
    hit = keyword_match(pattern, ["title", "content", "category"], ["tags"])
    return posts.where(status_predicate("post", status, threshold) & hit)


def visible_to(posts: DataFrame, viewer_id: str, is_admin: bool,
               threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Posts a viewer may see, with ``own``: public posts plus the viewer's own undeleted ones."""
    own = F.coalesce(F.col("user_id") == viewer_id, F.lit(False))
    if is_admin:
        kept = posts
    else:
        kept = posts.where(is_issued(threshold) | ((F.col("user_id") == viewer_id) & (F.col("is_delete") == 0)))
    return kept.withColumn("own", own)


def with_author(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join of posts to their author; unmatched posts keep NULL author fields."""
    authors = accounts.select("user_id", F.col("username").alias("author_name"),
                              F.col("avatar_url.key").alias("author_avatar_key"),
                              F.col("active").alias("author_active"))
    return posts.join(authors, "user_id", "left")


def in_categories(posts: DataFrame, names: Iterable[str]) -> DataFrame:
    return posts.where(F.col("category").isin(*list(names)))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based rank; a top-k sort, then a rank over k rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def popularity() -> list[Column]:
    """Likes, comments, views, issue time (newest, NULL last), then id."""
    return [F.col("like").desc(), F.col("comment_num").desc(), F.col("pv").desc(),
            F.col("issue_time").desc_nulls_last(), F.col("post_id").asc()]


def top_posts(posts: DataFrame, k: int = 100, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    ranked = top_k(posts.where(is_issued(threshold)), popularity(), k)
    return ranked.select(F.col("rank").cast("int"), "post_id", "like", "comment_num", "pv", "issue_time")


def paginate(df: DataFrame, order: list[Column], page: int, per_page: int,
             max_per_page: int = MAX_PER_PAGE) -> DataFrame:
    """One 1-based page of ``df`` with ``position``, ``data_total``, ``current_page`` and ``page_total``."""
    if per_page > max_per_page:
        raise ValueError(f"per_page {per_page} exceeds the limit of {max_per_page}")
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be positive")
    total = df.count()
    start = (page - 1) * per_page
    rows = df.orderBy(*order).offset(start).limit(per_page)
    ranked = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + start).cast("long"))
    page_total = -(-total // per_page)
    return ranked.withColumn("data_total", F.lit(total).cast("long")) \
        .withColumn("current_page", F.lit(page).cast("int")) \
        .withColumn("page_total", F.lit(page_total).cast("long"))


def newest_first() -> list[Column]:
    return [F.col("issue_time").desc(), F.col("update_time").desc(), F.col("post_id").asc()]


def post_page(posts: DataFrame, page: int = 3, per_page: int = 10, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    out = paginate(posts.where(is_issued(threshold)), newest_first(), page, per_page)
    return out.select("position", "post_id", "issue_time", "data_total", "current_page", "page_total")


def first_page(df: DataFrame, entity: str, id_col: str, order: list[Column], per_page: int) -> DataFrame:
    total = df.count()
    head = top_k(df, order, per_page, "position")
    return head.select(F.lit(entity).alias("entity"), F.col("position").cast("int"),
                       F.col(id_col).alias("item_id"), F.lit(total).cast("long").alias("total"))


def unified_search(posts: DataFrame, accounts: DataFrame, pattern: str, per_page: int = 10,
                   threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Public posts and active accounts matching ``pattern``: a total and first page per entity."""
    p = keyword_search(posts, pattern, "is_issued", threshold)
    a = accounts.where(F.col("active") & ~F.col("is_delete")
                       & keyword_match(pattern, ["username", "email", "custom_domain"]))
    return (first_page(p, "post", "post_id", [F.col("issue_time").desc(), F.col("post_id").asc()], per_page)
            .unionByName(first_page(a, "account", "user_id", [F.col("username").asc(), F.col("user_id").asc()],
                                    per_page)))


def named_selections(posts: DataFrame, selections: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Several labelled category selections in one scan; a post may carry several labels."""
    labels = F.array_compact(F.array(*[
        F.when(F.col("category").isin(*list(cats)), F.lit(label)) for label, cats in selections]))
    return posts.select(F.explode(labels).alias("label"), "post_id", "title")


def prepare_posts(posts: DataFrame, title_max: int = 50, content_max: int = 5000, tags_max: int = 5,
                  tag_len_max: int = 10, brief_len: int = 80) -> DataFrame:
    """Publishing clean-up with limit checks; ``reason`` names the first failed limit."""
    plain = plain_text(F.col("content"))
    title = strip_ws(F.col("title"))
    trimmed = F.transform(F.coalesce(F.col("tags"), F.array().cast("array<string>")), lambda t: strip_ws(t))
    cleaned = F.array_distinct(F.filter(trimmed, lambda t: t.isNotNull() & (t != "")))
    reason = (F.when(F.length(title) > title_max, "title_too_long")
              .when(F.length(plain) > content_max, "content_too_long")
              .when(F.coalesce(F.size("tags"), F.lit(0)) > tags_max, "too_many_tags")
              .when(F.exists(trimmed, lambda t: F.length(t) > tag_len_max), "tag_too_long"))
    return posts.select(
        "post_id", title.alias("title"), F.substring(plain, 1, brief_len).alias("brief"),
        F.length(plain).cast("long").alias("word_num"), cleaned.alias("tags"),
        F.try_element_at("imgs", F.lit(1)).getField("key").alias("cover_key"),
        reason.isNull().alias("ok"), reason.alias("reason"))


_COMMENT = r"(?s)<!--.*?-->"
# An img tag up to the value of its attribute named exactly src; quoted values of other attributes may hold anything.
_HTML_SRC = (r"(?i)<img(?=[\s/])(?:[\s/]*+(?!src\s*=)[^\s=/>\"']++(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++))?+)*+[\s/]*+"
             r"src\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_IMAGE = _HTML_SRC + r"(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>|!\[[^\]]*\]\([^)]*\)"
_MD_SRC = r"!\[[^\]]*\]\(\s*([^)\s]*)"


def extract_images(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every image reference (HTML ``img`` with ``src``, or markdown ``![alt](src)``) in order.

    HTML comments are removed first. ``src`` is lower-cased; duplicates are kept.
    """
    text = F.regexp_replace(F.col(text_col), _COMMENT, "")
    found = F.regexp_extract_all(text, F.lit(_IMAGE), 0)

    def src_of(m: Column) -> Column:
        html = F.concat(F.regexp_extract(m, _HTML_SRC, 1), F.regexp_extract(m, _HTML_SRC, 2),
                        F.regexp_extract(m, _HTML_SRC, 3))
        return F.lower(F.when(m.startswith("!"), F.regexp_extract(m, _MD_SRC, 1)).otherwise(html))

    srcs = F.transform(found, src_of)
    return df.select(F.col(id_col), F.posexplode(srcs).alias("pos", "src")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("position"), "src")


DEFAULT_AVATAR = "/static/default-avatar.png"


def asset_urls(posts: DataFrame, accounts: DataFrame, base: str = "https://cdn.example.test") -> DataFrame:
    """URLs of post images (one per ``imgs`` element) and account avatars (default when missing)."""
    imgs = posts.select(F.col("post_id").alias("owner_id"), F.posexplode("imgs").alias("pos", "img")).select(
        F.lit("post_img").alias("entity"), "owner_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.concat(F.lit(base + "/"), F.col("img.key")).alias("url"))
    key = F.col("avatar_url.key")
    avatars = accounts.select(
        F.lit("avatar").alias("entity"), F.col("user_id").alias("owner_id"), F.lit(1).alias("position"),
        F.when(key.isNull() | (key == ""), F.lit(base + DEFAULT_AVATAR))
        .otherwise(F.concat(F.lit(base + "/"), key)).alias("url"))
    return imgs.unionByName(avatars)


def public_copy(accounts: DataFrame, secret_cols: Sequence[str] = ("email", "permissions")) -> DataFrame:
    """Publishable accounts: secret columns dropped and phone numbers masked."""
    return accounts.drop(*secret_cols).withColumn("mphone_num", mask_phone(F.col("mphone_num")))


def _grams(text: Column) -> Column:
    """Every three characters in a row of a text."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1))


def _texts_with_grams(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """``(owner_id, key, in_post)``: the texts of the owner that may hold a key, by the key's rarest three characters.

    A text that holds a key holds all its characters in a row, so it is enough to look at the texts
    with the three that fewest of the owner's texts have. Keys of one or two characters go by the first.
    """
    characters = lambda text: F.filter(F.split(text, ""), lambda c: c != "")
    own = texts.join(keys.select(F.col("owner_id").alias("t_owner")).distinct(), "t_owner", "left_semi")
    index = own.select("t_owner", "t_post", F.explode(F.array_distinct(F.concat(_grams(F.col("t_text")), characters(F.col("t_text"))))).alias("gram"))
    lowered = F.lower("key")
    parts = F.when(F.length(lowered) < 3, F.slice(characters(lowered), 1, 1)).otherwise(_grams(lowered))
    wanted = keys.select("owner_id", "key", F.explode(F.array_distinct(parts)).alias("gram"))
    shares = (index.join(wanted.select(F.col("owner_id").alias("t_owner"), "gram").distinct(), ["t_owner", "gram"], "left_semi")
              .groupBy(F.col("t_owner").alias("owner_id"), "gram").agg(F.count(F.lit(1)).alias("texts")))
    rarest = (wanted.join(shares, ["owner_id", "gram"], "left").groupBy("owner_id", "key")
              .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "gram")).alias("rare")).where("rare.texts > 0"))
    return rarest.join(index, (F.col("owner_id") == F.col("t_owner")) & (F.col("rare.gram") == F.col("gram"))).select(
        "owner_id", "key", F.col("t_post").alias("in_post"))


def orphan_uploads(posts: DataFrame) -> DataFrame:
    """Uploads (``imgs`` keys) not referenced in any post text of the same owner.

    A word inside a key, with other characters on both sides, is a whole word of
    any text that holds the key. So texts are looked up by the longest such word,
    and only those that have it are searched for the whole key. Keys without such
    a word, like ``a.png``, are looked up by their rarest three characters. An empty
    key stands in any text.
    """
    uploads = posts.select(F.col("user_id").alias("owner_id"), "post_id",
                           F.explode("imgs").alias("img")).select("owner_id", "post_id", F.col("img.key").alias("key"))
    words = F.split(F.lower("key"), WORD_BREAK)
    inner = F.filter(F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(0))), lambda w: w != "")
    keys = (uploads.where("key IS NOT NULL").select("owner_id", "key").distinct()
            .withColumn("word", F.array_max(F.transform(inner, lambda w: F.struct(F.length(w), w.alias("word"))))["word"]))
    texts = (posts.where(F.col("content").isNotNull())
             .select(F.col("user_id").alias("t_owner"), F.col("post_id").alias("t_post"), F.lower("content").alias("t_text")))
    text_words = texts.select("t_owner", "t_post", F.explode(F.array_distinct(F.split("t_text", WORD_BREAK))).alias("t_word"))
    by_word = (keys.join(text_words, (F.col("owner_id") == F.col("t_owner")) & (F.col("word") == F.col("t_word")))
               .select("owner_id", "key", F.col("t_post").alias("in_post")))
    by_grams = _texts_with_grams(keys.where("word IS NULL AND key <> ''").select("owner_id", "key"), texts)
    holds = F.instr(F.col("t_text"), F.lower(F.col("key"))) > 0
    found = (by_word.unionByName(by_grams)
             .join(texts, (F.col("owner_id") == F.col("t_owner")) & (F.col("in_post") == F.col("t_post")) & holds, "left_semi"))
    empty = keys.where("key = ''").join(texts, F.col("owner_id") == F.col("t_owner"), "left_semi")
    referenced = (found.select("owner_id", "key").unionByName(empty.select("owner_id", "key")).distinct()
                  .withColumn("referenced", F.lit(True)))
    return (uploads.join(referenced, ["owner_id", "key"], "left")
            .select("owner_id", "post_id", "key", F.col("referenced").isNull().alias("orphan")))


#: Parts of a pattern that end a run of fixed characters: a class, a simple group, a repetition, an escaped letter.
_PATTERN_PART = re.compile(r"\[\^?[^\[\]\\]+\]|\([^()\[\]\\?]*\)|\{[^}]*\}|\\.|.", re.S)
#: More rules than this are looked up by their words.
DIRECT_RULES = 50


def fixed_words(rule: str) -> list[str] | None:
    """For each alternative of a pattern, the longest text that stands in all its matches.

    None if an alternative has no such text of three characters, or if the pattern has parts
    that are not looked into, like nested groups and flags.
    """
    words, runs = [], [""]
    for part in [*_PATTERN_PART.findall(rule), "|"]:
        if part in ("[", "(", ")", "\\Q", "\\E", "\\"):
            return None
        if part == "|":
            words.append(max(runs, key=len))
            runs = [""]
        elif part in ("*", "?") or part[0] == "{" and len(part) > 1:
            runs[-1] = runs[-1][:-1]  # the character before may be missing
            runs.append("")
        elif part in (".", "^", "$", "+") or len(part) > 1 and (part[0] != "\\" or part[1].isalnum()):
            runs.append("")
        else:
            runs[-1] += part[-1]
    return words if min(map(len, words)) >= 3 else None


def rule_pattern(rule: str) -> str:
    """The pattern to search a text for that finds what ``^rule$`` finds.

    Only the first alternative of a rule is bound to the start of a text. At the start of the others
    ``.*`` adds no match, but the rest of a line is read again from each of its characters, so it is left out.
    Rules with groups, classes or escapes stay as they are.
    """
    if not re.search(r"[(\[\\]", rule):
        rule = re.sub(r"\|(\.\*)+(?![*+?{])", "|", rule)
    # (?d): only \n ends a line, so '.' and '$' follow the platform's regex semantics.
    return f"(?d)^{rule}$"


def rule_screen(comments: DataFrame, accounts: DataFrame, rules: Sequence[str],
                exempt_roles: Sequence[str] = STAFF_ROLES) -> DataFrame:
    """(comment_id, rule) for every stored block rule matching ``^rule$`` (case-sensitive).

    Comments by staff accounts are exempt; comments by unknown accounts are screened.
    A few rules are each tried on every comment, as literal patterns that compile once per
    task. Of many rules, those with fixed words are tried only on comments that have three
    characters in a row of such a word, then the word.
    """
    staff = accounts.where(F.col("role_id").isin(*exempt_roles)).select("user_id")
    screened = comments.join(staff, "user_id", "left_anti")
    words = {r: fixed_words(r) for r in rules} if len(rules) > DIRECT_RULES else {}
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(F.col("content").rlike(rule_pattern(r)), F.lit(False)), F.lit(r)) for r in rules if not words.get(r)]))
    # This filter runs before the join, so only comments with a hit are shuffled for it.
    direct = screened.where(F.size(hits) > 0).select("comment_id", F.explode(hits.cast("array<string>")).alias("rule"))
    if not any(words.values()):
        return direct
    grams = {w: {w[i:i + 3] for i in range(len(w) - 2)} for found in words.values() for w in found or []}
    shared = Counter(g for found in grams.values() for g in found)
    looked_up = [(r, w, min(grams[w], key=lambda g: (shared[g], g)), rule_pattern(r)) for r, found in words.items() for w in found or []]
    # As small as the list of rules that was given.
    index = F.broadcast(comments.sparkSession.createDataFrame(looked_up, "rule string, word string, gram string, pattern string"))
    found = (screened.select("comment_id", "content", F.explode(F.array_distinct(_grams(F.col("content")))).alias("gram"))
             .join(index, "gram").where(F.contains("content", "word") & F.rlike("content", "pattern")))
    return direct.unionByName(found.select("comment_id", "rule").distinct())


def permission_audit(accounts: DataFrame, resources: Sequence[tuple[str, int]]) -> DataFrame:
    """Who may reach which resource under bit-mask permissions, with the role rank (bit length).

    The resource list is a parameter, so it is expanded per account with
    ``explode`` over a literal array instead of a join.
    """
    res = F.array(*[F.struct(F.lit(r).alias("resource"), F.lit(m).cast("long").alias("required"))
                    for r, m in resources])
    perm = F.col("permissions")
    rank = F.when(perm == 0, F.lit(0)).otherwise(F.length(F.bin(perm))).cast("int")
    rows = accounts.select("user_id", "active", "is_delete", perm, F.explode(res).alias("r"))
    allowed = (F.col("r.required") == 0) | F.coalesce(
        F.col("active") & ~F.col("is_delete") & ((perm.bitwiseAND(F.col("r.required"))) != 0), F.lit(False))
    return rows.select("user_id", F.col("r.resource").alias("resource"), allowed.alias("allowed"), rank.alias("rank"))
