"""Main text of web pages by site style trees.

The pages of a host share a template. Their element trees are merged into one
style tree; a node that looks the same and says the same on most pages has low
entropy and belongs to the template. Such branches are removed from each page.
Elements that HTML itself marks as menus, forms and the like are part of the tree, and
also go where a site has too few pages to show its template. A class or id that speaks
of an advert or a sidebar only makes a branch less important, as wrappers of the main
text often have such names too.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicops.llm.common import MAX_BROADCAST_KEYS, slices
from civicops.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Comments, declarations and tags; a quoted attribute value may hold ">". What never closes reaches to the end of the page,
#: so that no part of it is read twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]++)))?+""")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta output q ruby rb rp rt s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is no text of the page.
RAW = frozenset("script style template noscript iframe object svg math textarea title select canvas audio video".split())
#: Of these, a slash at the end of the start tag closes only the following.
SELF_CLOSING = frozenset(("svg", "math"))
#: Elements and roles that are never part of the main text.
APART = frozenset("nav footer aside form button dialog menu".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
#: Words in a class or id that hint at such parts.
APART_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu sidebar footer "
    "notice notices alert cookie cookies consent gdpr comment comments respond disqus share sharing social related breadcrumb "
    "breadcrumbs newsletter subscribe signup popup modal overlay pagination pager toolbar widget masthead".split())
#: Those of them that take an element out of a line of text.
ADVERT_WORDS = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion".split())
#: Those of them that name readers' replies, which may be longer than the text they reply to.
REPLY_WORDS = frozenset("comment comments respond disqus".split())
#: With one of these, a name tells how the page is laid out or set, as in "no-sidebar" and "comments-open".
STATE_WORDS = frozenset("no has with without open closed enabled disabled".split())
#: Characters from which on a branch with a hint can be the main text for its length.
STORY_CHARS = 200
#: What the importance of a node in or under a branch with a hint is multiplied by.
HINTED = 0.5
#: Elements nested deeper than this, as in pages that never close any, stand beside the deepest, as browsers have it.
MAX_DEPTH = 512
#: Longer names of a node, its classes and id, are hashed.
MAX_NAME = 200
#: Start tags that end an open element of the same row, but none outside its container.
ENDS = {"p": ({"p"}, ()), "li": ({"p", "li"}, ("ul", "ol", "menu")), "dt": ({"p", "dt", "dd"}, ("dl",)),
        "dd": ({"p", "dt", "dd"}, ("dl",)), "tr": ({"p", "td", "th", "tr"}, ("table",)), "td": ({"p", "td", "th"}, ("tr", "table")),
        "th": ({"p", "td", "th"}, ("tr", "table")), "option": ({"option"}, ("select",))}


def hints(marks: str) -> frozenset[str]:
    """The words in a class and id that hint at a part beside the main text."""
    found: set[str] = set()
    for name in marks.split():
        parts = set(re.split(r"[_-]+", name))
        if STATE_WORDS.isdisjoint(parts):
            found |= APART_WORDS & parts
    return frozenset(found)


def attributes_of(tag: str) -> dict[str, str]:
    """The attributes in a start tag, without values where it gives none; the first of equal names counts."""
    return {k.lower(): a or b or c for k, a, b, c in reversed(ATTRIBUTE.findall(tag))}


def _left_out(attributes: dict[str, str]) -> bool:
    """Whether an element inside a line is hidden or an advert."""
    return "hidden" in attributes or not ADVERT_WORDS.isdisjoint(hints(f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()))


def page_tree(page: str) -> tuple[list[tuple[str, str, tuple[int, ...]]], list[tuple[str, frozenset[str], tuple[int, ...]]]]:
    """The blocks of text of a page and its branches of note.

    A block is ``(path in the element tree, text, branches around it)``. A branch of note
    is an article, a main element or one with hints: ``(kind, hints, branches around it and itself)``.
    In a path, "!" stands before an element with hints and "~" before one that HTML marks as apart;
    the latter has no branches of note.
    """
    blocks: list[tuple[str, str, tuple[int, ...]]] = []
    branches: list[tuple[str, frozenset[str], tuple[int, ...]]] = []
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]  # tag, path, whether apart, in the main part, branches
    words: list[str] = []
    muted: list = []  # an advert or hidden element inside a line: its tag, how many of these are open, where its text begins

    def flush() -> None:
        if muted:
            del words[muted[2]:], muted[:]
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        _, path, _, _, around = stack[-1]
        if text:
            blocks.append((path, text, around))

    at, skipped = 0, None
    for tag in TAG.finditer(page):
        if tag.start() < at:
            continue
        words.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1] and not (name in SELF_CLOSING and tag[3].endswith("/")):
                if skipped is None or skipped[0] != name:
                    skipped = name, re.compile(rf"</{re.escape(name)}\s*>", re.I)
                end = skipped[1].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                words.append(" ")
            elif muted and name == muted[0]:
                muted[1] += -1 if tag[1] else 1
                if not muted[1]:
                    del words[muted[2]:], muted[:]
            elif not muted and not tag[1] and name not in VOID and tag[3].strip() and _left_out(attributes_of(tag[3])):
                muted[:] = name, 1, len(words)
            continue
        flush()
        if tag[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        closed, within = ENDS.get(name, ({"p"}, ()))
        depth = len(stack)
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in closed:
                depth = i
            elif stack[i][0] in within or not within:
                break
        del stack[depth:]
        if name in VOID:
            continue
        attributes = attributes_of(tag[3]) if tag[3].strip() else {}
        if len(stack) > MAX_DEPTH:
            stack.pop()
        _, path, apart, inside, around = stack[-1]
        marks = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()
        role, hinted = attributes.get("role", "").lower(), frozenset()
        if name not in ("html", "body", "main"):
            apart = (apart or name in APART or name == "header" and not inside or "hidden" in attributes
                     or role in APART_ROLES)
            hinted = hints(marks)
        kind = "article" if name == "article" else "main" if name == "main" or role == "main" else ""
        if (kind or hinted) and not apart:
            around = (*around, len(branches))
            branches.append((kind, hinted, around))
        if marks.strip():
            name_path = f"{name}.{'.'.join(re.sub(r'[0-9]+', '0', marks).split())}"
            if len(name_path) > MAX_NAME:
                name_path = f"{name}.{xxhash.xxh64_hexdigest(name_path)}"
        else:
            name_path = name
        stack.append((name, f"{path}/{'~' if apart else '!' if hinted else ''}{name_path}", apart, inside or bool(kind), around))
    words.append(page[at:])
    flush()
    return blocks, branches


def beside(blocks: list[tuple[str, str, tuple[int, ...]]], branches: list[tuple[str, frozenset[str], tuple[int, ...]]]) -> set[int]:
    """The branches whose hints hold: those without the main element, the page's article or most of its text.

    A hint that most of the text has, in whatever many branches, tells nothing apart
    on this page. Replies count as the main text only if there is hardly anything else.
    """
    sizes, total = [0] * len(branches), 0
    for _, text, around in blocks:
        total += len(text)
        for b in around:
            sizes[b] += len(text)
    spared: set[int] = set()
    articles = [b for b, (kind, hinted, _) in enumerate(branches) if kind == "article" and REPLY_WORDS.isdisjoint(hinted)]
    longest = max(articles, key=sizes.__getitem__, default=-1)
    for b, (kind, hinted, around) in enumerate(branches):
        if kind == "main" or b == longest and 4 * sizes[b] >= total:
            spared.update(around)
        elif sizes[b] >= STORY_CHARS and sizes[b] >= total * (0.5 if REPLY_WORDS.isdisjoint(hinted) else 0.8):
            spared.add(b)
    left = {b: hinted for b, (_, hinted, _) in enumerate(branches) if hinted and b not in spared}
    shares: dict[str, int] = {}
    for _, text, around in blocks:
        for word in frozenset().union(*(left[b] for b in around if b in left)):
            shares[word] = shares.get(word, 0) + len(text)
    common = {w for w, n in shares.items() if n >= STORY_CHARS and 2 * n >= total} - REPLY_WORDS
    return {b for b, hinted in left.items() if hinted - common}


def main_blocks(blocks: list[tuple[str, str, tuple[int, ...]]], branches: list[tuple[str, frozenset[str], tuple[int, ...]]],
                template: Collection[str] = ()) -> list[tuple[str, str]]:
    """The blocks of a page's main part: ``(path, text)``, without the nodes of its site's template.

    Articles are the main part if one of them has more text than all that stands
    outside articles, else the main element if it has more than the rest, else the body.
    """
    blocks = [b for b in blocks if b[0] not in template and "/~" not in b[0]]
    kinds = [kind for kind, _, _ in branches]
    if any(hinted for _, hinted, _ in branches):
        apart = beside(blocks, branches)
        # Where all text has hints, they tell nothing.
        blocks = [b for b in blocks if apart.isdisjoint(b[2])] or [b for b in blocks if not any(kinds) or any(kinds[i] for i in b[2])]
    for wanted in ("article", "main"):
        sizes: dict[int, int] = {}
        for _, text, around in blocks:
            top = next((b for b in around if kinds[b] == wanted), -1)
            sizes[top] = sizes.get(top, 0) + len(text)
        outside = sizes.pop(-1, 0)
        if max(sizes.values(), default=0) > outside:
            return [(path, text) for path, text, around in blocks if any(kinds[b] == wanted for b in around)]
    return [(path, text) for path, text, _ in blocks]


def page_blocks(page: str, template: Collection[str] = ()) -> list[tuple[str, str]]:
    """The blocks of text of a page's main part: ``(path in the element tree, text)``."""
    return main_blocks(*page_tree(page), template)


def template_nodes(pages: DataFrame, host: Column, html_col: str, min_pages: int, min_importance: float) -> DataFrame:
    """``(host, nodes)``: the paths of each host's style tree whose importance is low.

    A node looks alike on two pages if it has as many blocks there, and says the same if
    a block has the same text. From ``m`` different pages with the node come

    * the entropy of its looks, with logarithms to base ``m``;
    * the mean over its different texts of ``1 - log_m(pages with the text)``.

    Its importance is the greater of both, and less where HTML, a class or an id tells
    of a part beside the main text. Pages with the same main part count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for name, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                blocks, branches = page_tree(page or "")
                same = xxhash.xxh64_intdigest("\n".join(t for _, t in main_blocks(blocks, branches))) >> 1
                counts: dict[str, int] = {}
                for path, text, _ in blocks:
                    counts[path] = counts.get(path, 0) + 1
                    rows.append((name, path, True, xxhash.xxh64_intdigest(text) >> 1, same))
                rows += [(name, path, False, n, same) for path, n in counts.items()]
            if rows:
                kinds = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["host", "node", "content", "value", "page"])

    seen = pages.select(host.alias("host"), F.col(html_col).alias("html")).mapInArrow(
        run, "host string, node string, content boolean, value long, page long").distinct()
    each = seen.groupBy("host", "node", "content", "value").agg(F.count(F.lit(1)).alias("n"))
    looks, texts = ~F.col("content"), F.col("content")
    node = each.groupBy("host", "node").agg(
        F.sum(F.when(looks, F.col("n"))).alias("m"), F.sum(F.when(looks, F.col("n") * F.log("n"))).alias("alike"),
        F.avg(F.when(texts, F.log("n"))).alias("repeated")).where(F.col("m") >= min_pages)
    look = 1 - F.col("alike") / F.col("m") / F.log("m")
    said = 1 - F.col("repeated") / F.log("m")
    weight = F.when(F.col("node").rlike("/[!~]"), HINTED).otherwise(1.0)
    return node.where(F.greatest(look, said) * weight < min_importance).groupBy("host").agg(F.collect_set("node").alias("nodes"))


def node_hash(path: str) -> int:
    """What Spark's ``xxhash64`` gives for a path."""
    value = xxhash.xxh64_intdigest(path, 42)
    return value - (1 << 64) if value >> 63 else value


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = 10,
              min_importance: float = 0.2) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` has the blocks of the page's main part in order, joined by line breaks,
    with single spaces inside a block and character references decoded. It is empty
    for a null page and one without such text. Template branches are those with an
    importance under ``min_importance`` on hosts where at least ``min_pages`` different
    pages have them. Pages without an address form one host. Rows may repeat.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))
    shared_dir(pages.sparkSession)
    # Nodes are sent as hashes, 8 bytes each, and only as many as fit every task.
    templates = (template_nodes(pages, host, html_col, min_pages, min_importance)
                 .select(F.col("host").alias("of"), F.transform("nodes", lambda n: F.xxhash64(n)).alias("nodes")).checkpoint())
    if (templates.agg(F.sum(F.size("nodes") + 8)).first()[0] or 0) <= MAX_BROADCAST_KEYS:
        templates = F.broadcast(templates)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    rows = (rows.join(templates, F.col("host") == F.col("of"), "left")
            .select("page_id", "url", "html", "nodes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = []
            for page, nodes in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                (blocks, branches), hashes = page_tree(page or ""), frozenset(nodes or ())
                template = {path for path in {b[0] for b in blocks} if node_hash(path) in hashes} if hashes else ()
                texts.append("\n".join(text for _, text in main_blocks(blocks, branches, template)))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(run, f"page_id {dict(rows.dtypes)['page_id']}, url string, text string, n_chars long")
