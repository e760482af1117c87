"""Page and file operators on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from civicops.llm import jobs, licenses, site_style, warc

PAGES = "page_id long, url string, html string, host string, nodes string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)


# A made-up page with every part that is not the article.
FULL = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="ad">Buy</div><div id="cookie-notice">Cookies</div>
<main><article><h1>Tea &amp; <i>cake</i></h1><p><b>First
 line<br>second<p data-x="a>b">Third&nbsp;&#8212; &lt;p&gt;<ul><li>one<li>two</ul><form><p>Name</form>
<section class="comments"><p>Nice!</section></article></main><aside>More</aside><footer>&copy; us</footer>"""


def test_blocks_of_a_full_page():
    text = [t for _, t in site_style.page_blocks(FULL)]
    assert text == ["Tea & cake", "First line second", "Third — <p>", "one", "two"]


def test_odd_tags_are_read_as_browsers_do():
    assert told('<p>One<script src="a.js"/>var x=1;</script> two') == ["One two"]
    assert told('<p>One<svg/> two') == ["One two"]
    assert told('<div class="a"">Story <b title="x>y">goes</b> on') == ["Story goes on"]
    assert told('<p>Buy <a href=x>this</a> now') == ["Buy this now"]
    assert told('<p>One <span class="ad">Buy <span>it</span> now</span>two <i hidden>three</i><span class="word">four</span>') == ["One two four"]
    assert told('<p>One <span hidden="">never closed<p>two') == ["One", "two"]
    assert told("<p>One <a href='never closed>two") == ["One two"] and told("<p>One <b") == ["One"]


def test_broken_pages_take_no_long():
    """Made-up long pages in which nothing closes."""
    for part in ("<a ", "<a x=\"", "<a x='\"", "<!", "<!--", "<p", "<", "<script>", "a=", "<b a", "<span hidden>", "</p", "<div>x", "<article>x", "<div class='ad'>x"):
        for page in (part * (300_000 // len(part)), "<p " + part * (300_000 // len(part)) + ">"):
            began = time.process_time()
            site_style.page_blocks(page)
            assert time.process_time() - began < 10, part


STORY = "The ferry to the island leaves at nine. " * 12


def told(page):
    return [t for _, t in site_style.page_blocks(page)]


def test_names_of_wrappers_do_not_drop_the_story():
    # Made-up pages whose wrappers have the class names of common page builders.
    story, ad = STORY.strip(), '<div class="ad">Buy now</div>'
    for page in (f'<div class="content-sidebar-wrap">{ad}<main><p>{story}</main></div>',
                 f'<div class="no-sidebar">{ad}<article><p>{story}</article></div>',
                 f'<div class="elementor-widget-theme-post-content"><p>{story}</div>{ad}',
                 f'{ad}<article class="post comments-open"><p>{story}</article>',
                 f'{ad}<div class="sidebar-layout"><article><p>Short.</article></div>'):
        assert told(page) == [story if story in page else "Short."]
    parts = [f"{i} {story}" for i in range(5)]
    assert told(ad + "".join(f'<div class="text-widget"><p>{p}</div>' for p in parts)) == parts
    replies = "".join(f'<li class="comment"><p>{i} {story}' for i in range(9))
    assert told(f'<div><p>{story}</div><div id="comments"><ol>{replies}</ol></div>') == [story]


def test_an_article_card_does_not_replace_the_story():
    story, card = STORY.strip(), "<article><h3>Another story</h3></article>"
    assert told(f"<main><p>{story}</p>{card}</main>") == [story, "Another story"]
    assert told(f"<div><p>{story}</p></div>{card}") == [story, "Another story"]
    assert told(f"<main><p>{story}</p></main>{card}") == [story]
    assert told(f"<main><p>Home</p><article><p>{story}</article></main>") == [story]


def test_main_text(spark):
    body = "<body><div class='top'>Welcome to our site</div><div class='text'><p>Story {0}<p>More of {0}</div><div class='end'>Thanks</div></body>"
    rows = [(i, "http://a.example/x", body.format(i)) for i in range(12)] + [
        (20, "http://b.example", body.format("b")), (21, None, FULL), (22, "http://a.example", None), (23, "::", ""), (0, "http://a.example/x", body.format(0))]
    found = {r["page_id"]: r for r in site_style.main_text(pages(spark, rows)).collect()}
    assert all(found[i]["text"] == f"Story {i}\nMore of {i}" for i in range(12))  # the template is gone
    assert found[20]["text"] == "Welcome to our site\nStory b\nMore of b\nThanks"  # one page shows no template
    assert found[21]["n_chars"] == len(found[21]["text"]) > 20
    assert found[22]["text"] == found[23]["text"] == "" and found[22]["n_chars"] == 0
    assert site_style.main_text(pages(spark, rows)).count() == len(rows)
    assert site_style.main_text(pages(spark, [])).count() == 0


def plain_template(pages, min_pages, min_importance):
    """The nodes of low importance of one site, computed page by page."""
    looks, texts = defaultdict(Counter), defaultdict(Counter)
    for page in set(pages):
        blocks, _ = site_style.page_tree(page)
        for path, n in Counter(path for path, _, _ in blocks).items():
            looks[path][n] += 1
        for path, text in {(path, text) for path, text, _ in blocks}:
            texts[path][text] += 1
    found = set()
    for path, seen in looks.items():
        if (m := seen.total()) >= min_pages:
            look = -sum(n / m * math.log(n / m, m) for n in seen.values())
            said = sum(1 - math.log(n, m) for n in texts[path].values()) / len(texts[path])
            if max(look, said) * (0.5 if "/!" in path or "/~" in path else 1) < min_importance:
                found.add(path)
    return found


def test_the_tree_finds_menus_footers_and_adverts(spark):
    # A made-up site: every page has its own story, and some have a longer menu or another advert.
    site = [f"<nav><ul><li>Home<li>News{'<li>Shop' if i % 9 == 0 else ''}</ul></nav><div class='ad'>Buy {'tea' if i % 8 else 'cake'}</div>"
            f"<div class='top'>Welcome</div><main><h1>Story {i}</h1><p>It was day {i}.{'<p>And more.' if i % 2 else ''}</main><footer>Us</footer>"
            for i in range(40)]
    rows = pages(spark, [(i, "http://a.example", p) for i, p in enumerate(site)])
    found = site_style.template_nodes(rows, F.lit("a"), "html", 10, 0.2).collect()
    nodes = set(found[0]["nodes"])
    assert len(found) == 1 and nodes == plain_template(site, 10, 0.2)
    assert {"/~nav/~ul/~li", "/div.top", "/!div.ad", "/~footer"} <= nodes and not any("main" in n for n in nodes)
    for i, page in enumerate(site):
        assert [t for p, t, _ in site_style.page_tree(page)[0] if p not in nodes][:2] == [f"Story {i}", f"It was day {i}."]


def test_copies_of_a_page_are_no_template(spark):
    page = "<article><h1>Same</h1><p>News</article>"
    found = site_style.main_text(pages(spark, [(i, "http://a.example", page) for i in range(30)])).collect()
    assert {r["text"] for r in found} == {"Same\nNews"}


def test_archive_round_trip(spark, scratch_dir):
    long = "café " * 300
    rows = [(1, "http://a", "short"), (2, "http://b", "short"), (3, "http://c", long), (5, "http://d\r\nx", long), (4, None, long),
            (6, "http://e", None), (7, "http://f", f"a WARC/1.1\r\nWARC-Type: x\r\n\r\nb\r\n\r\n{long}WARC/1.1\r\n"), (8, "http://g", "\r\n\r\n")]
    warc.write_archives(pages(spark, rows), scratch_dir)
    found = {int(r["metadata"]["captureId"]): r for r in warc.assemble_captures(warc.read_records(spark, scratch_dir)).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        payload, response = (html or "").encode(), found[i]["response"]
        assert (response["payload_bytes"], response["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert response["record_type"] == ("revisit" if i in (3, 4) else "response")
        assert response["payload"] == (None if i in (3, 4) else payload)
        assert found[i]["request"]["http"].startswith("GET ")
    assert found[3]["response"]["refers_to"] == found[5]["response"]["record_id"]
    warc.write_archives(pages(spark, []), f"{scratch_dir}-empty")
    assert warc.assemble_captures(warc.read_records(spark, f"{scratch_dir}-empty")).count() == 0


def test_captures_without_an_identifier_of_their_own(spark, scratch_dir):
    long, twin = "tea " * 400, "cake " * 400
    rows = [(None, "http://a", "one"), (None, "http://a", "two"), (None, None, "three"), (1, "http://b", "four"), (1, "http://b", "five"),
            (1, "http://b", "five"), (None, "http://c", long), (None, "http://d", long), (2, "http://e", long), (2, "http://f", long),
            (3, "http://g", twin), (3, "http://g", twin)]
    warc.write_archives(pages(spark, rows), scratch_dir)
    records = warc.read_records(spark, scratch_dir).collect()
    assert len({r["record_id"] for r in records}) == len(records) == 3 * len(rows)
    found = warc.assemble_captures(warc.read_records(spark, scratch_dir)).collect()
    by_digest = {hashlib.sha1(h.encode()).hexdigest(): h for _, _, h in rows}
    assert sorted((r["metadata"]["captureId"], r["target_uri"], by_digest[r["response"]["payload_digest"]]) for r in found) == sorted(
        (str(i or ""), url or "", h) for i, url, h in rows)
    stored = {r["response"]["record_id"]: r["response"]["payload"] for r in found if r["response"]["record_type"] == "response"}
    revisits = [r["response"]["refers_to"] for r in found if r["response"]["record_type"] == "revisit"]
    assert sorted(stored[r] for r in revisits) == sorted([long.encode()] * 3 + [twin.encode()])


def test_the_largest_identifier_is_stored_also_if_repeated(spark, scratch_dir):
    long = "tea " * 400
    rows = [(9, "http://a", long), (9, "http://a", long), (2, "http://b", long), (9, None, "short"), (9, None, "short")]
    for row in rows:
        spark.createDataFrame([row], "page_id long, url string, html string").write.mode("append").parquet(f"{scratch_dir}/pages.parquet")
    found = sorted(map(tuple, jobs.page_archive(spark, scratch_dir, f"{scratch_dir}/archive").collect()), key=str)
    digest, short = (hashlib.sha1(t.encode()).hexdigest() for t in (long, "short"))
    assert found == sorted([(9, 1600, digest, "response", None), (9, 1600, digest, "revisit", 9), (2, 1600, digest, "revisit", 9),
                            (9, 5, short, "response", None), (9, 5, short, "response", None)], key=str)


def test_licenses_are_inherited(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("LICENSE", mit), ("a/LICENSE.txt", f"Some project\n{apache}\n"), ("a/b/c/x.py", "print(1)"), ("a/y.py", f"text\n{mit}"),
             ("z.py", ""), ("q/r/s.py", None), (None, "text"), ("ab/x.py", "the work is under way"), ("q/r/s.py", None)]
    found = licenses.file_licenses(spark.createDataFrame([(*f, "x") for f in files], "path string, text string, notice string"))
    by = {r["path"]: (r["license"], r["own"], r["inherited_from"]) for r in found.collect()}
    assert by["a/b/c/x.py"] == ("Apache-2.0", False, "a") and by["a/y.py"] == ("MIT", True, None)
    assert by["z.py"] == by["q/r/s.py"] == by["ab/x.py"] == ("MIT", False, "")
    assert by[None] == (None, False, None) and found.count() == len(files)
    assert licenses.file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def matcher(files, shares):
    return licenses.Matcher(licenses.TEMPLATES, {t: int(files * s) for t, s in shares.items()}, files)


def test_a_notice_is_found_in_tables_of_any_size():
    shares = {"the": 0.6, "under": 0.03, "licensed": 0.02, "license": 0.02, "version": 0.014, "apache": 0.006, "2.0": 0.006}
    for after in ("", " foo", " foo bar", " see the file beside this one for more"):
        found = [matcher(n, shares).best(f"# Licensed under the Apache License, Version 2.0.{after}\nprint(1)") for n in (1000, 100_000, 10_000_000)]
        assert {f[0] for f in found} == {"Apache-2.0"} and min(f[1] for f in found) > 0.95
        assert max(f[1] for f in found) - min(f[1] for f in found) < 1e-6


def test_common_wording_is_still_found():
    shares = {t: 0.3 for _, text in licenses.TEMPLATES for t in licenses.terms(text)}
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software\n"
             "and associated documentation files, to deal in the Software without restriction.")
    terms = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."
    for text, name in ((grant, "MIT"), (terms, "BSD-3-Clause")):
        for share in (0.01, 0.3):
            found = matcher(1000, dict.fromkeys(shares, share)).best(f"x = 1\n{text}\ny = 2")
            assert found[0] == name and found[1] > 0.7


GPL_HEADER = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""
BSD = """Copyright (c) 2020, A. Maker
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
THIRD = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_close_licences_are_told_apart():
    shares = {"the": 0.6, "under": 0.03, "license": 0.02, "version": 0.014, "apache": 0.006, "software": 0.1}
    expected = {
        BSD.format(""): "BSD-2-Clause", BSD.format(THIRD): "BSD-3-Clause",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007": "GPL-3.0",
        "GNU Lesser General Public License, version 2.1": "LGPL-2.1", "GNU Lesser General Public License, version 3": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Apache License, Version 1.1": "Apache-1.1", "Apache License, Version 2.0": "Apache-2.0", "Apache License, Version 7.5": None,
        "CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        GPL_HEADER.format(2): "GPL-2.0", GPL_HEADER.format(3): "GPL-3.0",
        GPL_HEADER.format("2.1").replace("General", "Lesser General"): "LGPL-2.1",
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "SPDX-License-Identifier: Zlib": None, "The licensed ferry leaves at nine.": None, "": None}
    for files in (1000, 10_000_000):
        found = matcher(files, shares)
        answers = {text: name if cosine >= 0.7 else None for text in expected for name, cosine in [found.best(text)]}
        assert answers == expected


def test_long_texts_full_of_notices_take_no_long():
    found, text = matcher(1000, {}), GPL_HEADER.format(3) * 2000
    began = time.process_time()
    assert found.best(text)[0] == "GPL-3.0" and time.process_time() - began < 20
