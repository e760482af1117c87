"""Jobs over messages, codes, files, roles and settings against reference SQL, and the laws of edits."""

from __future__ import annotations

import base64
import functools
import hashlib
import ipaddress
import re

import pytest

from civicops.plans import dashboard
from civicops.operators import lookups as L
from civicops.plans import platform as P
from civicops.sources import files
from tests.compare import assert_same

QUERIES = ["message_failure_summary", "message_unread_counts", "unused_roles", "category_rename_propagate", "code_verify_match",
           "login_geo_enrich", "object_checksum_reconcile", "url_role_access", "media_file_inventory", "settings_sync", "settings_version_snapshot"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, table_set):
    base = request.getfixturevalue(table_set)
    assert_same(getattr(P, name)(spark, base), base, getattr(P, f"{name.upper()}_SQL"))


def test_dashboard_run_replaces_its_tables(spark, odd, scratch_dir):
    first = sorted(map(tuple, dashboard.dashboard_report_job(spark, odd, scratch_dir).collect()))
    assert sorted(map(tuple, dashboard.dashboard_report_job(spark, odd, scratch_dir).collect())) == first
    assert dict(first) == {name: report(spark, odd).count() for name, report in dashboard.REPORTS.items()}
    stored = spark.read.parquet(f"{scratch_dir}/message_failure_summary")
    assert_same(stored, odd, P.MESSAGE_FAILURE_SUMMARY_SQL)


def test_files_of_a_folder(spark, tmp_path):
    root = tmp_path / "docs"
    for name, content in {"a.txt": b"one", "docs/b c.png": b"b", "docs/d.txt": b"two"}.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "docs" / "empty").write_bytes(b"")
    long = bytes(range(256)) * 4000
    (root / "long").write_bytes(long)
    read = functools.partial(files.folder_inventory, spark, block_bytes=1000)
    assert {r["key"]: (r["size"], r["sha256"]) for r in read(str(root)).collect()} == {
        k: (len(v), hashlib.sha256(v).hexdigest())
        for k, v in {"a.txt": b"one", "docs/b c.png": b"b", "docs/d.txt": b"two", "docs/empty": b"", "long": long}.items()}
    assert [r["key"] for r in read(f"{root}/", r"\.txt$", prefix="docs/").collect()] == ["docs/d.txt"]
    assert {r["key"] for r in read(f"file://{root}", r"\.txt$", keep=False).collect()} == {
        "docs/b c.png", "docs/empty", "long"}


def test_a_task_hashes_a_file_block_by_block(tmp_path, monkeypatch):
    sizes = []

    class Digest:
        def update(self, block):
            sizes.append(len(block))

        def hexdigest(self):
            return ""

    (tmp_path / "long").write_bytes(b"x" * 2500)
    (tmp_path / "other").write_bytes(b"x" * 10)
    reader = files.FolderDigestReader({"path": str(tmp_path), "blockBytes": "1000", "taskBytes": "2000"})
    parts = reader.partitions()
    monkeypatch.setattr(files.hashlib, "sha256", Digest)
    assert len(parts) == 2 and sum(len(list(reader.read(p))) for p in parts) == 2 and max(sizes) == 1000 and sum(sizes) == 2510


def test_settings_map_holds_the_newest_values(spark, sf001):
    stored = [r for r in spark.read.parquet(f"{sf001}/settings.parquet").where("source = 'stored'").collect()]
    newest = max(r["conf_version"] for r in stored)
    expect: dict = {}
    for r in stored:
        if r["conf_version"] == newest:
            expect.setdefault(r["project"], {})[r["key"]] = r["value"]
    assert {r["project"]: r["settings"] for r in P.settings_map(spark, sf001).collect()} == expect


def test_setting_values_fit_their_type_or_have_an_error(spark, sf001):
    typed = ["int_value", "float_value", "bool_value", "string_value", "list_json", "object_json"]
    rows = P.setting_value_coerce(spark, sf001).collect()
    assert {r["error"] for r in rows} > {None}
    for r in rows:
        assert sum(r[c] is not None for c in typed) == (r["error"] is None)
        if r["type"] == "int" and r["error"] is None:
            assert r["int_value"] == int(r["value"])


def test_avatars_are_decoded_or_refused(spark, sf001):
    uploads = {r["record_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/platform_log.parquet").where("kind = 'avatar'").collect()}
    rows = P.avatar_blob_ingest(spark, sf001).collect()
    assert {r["record_id"] for r in rows} == set(uploads) and {None} < {r["reject"] for r in rows}
    for r in rows:
        assert (r["data"] is None) == (r["reject"] is not None)
        if r["data"] is not None:
            assert bytes(r["data"]) == base64.b64decode(uploads[r["record_id"]].partition(",")[2])


def test_post_edits_follow_plain_rules(spark, sf001):
    """The same as applying the edits one by one."""
    stored = {r["post_id"]: r.asDict() for r in spark.read.parquet(f"{sf001}/posts.parquet").collect()}
    posts, action = {k: dict(r) for k, r in stored.items()}, dict.fromkeys(stored, "keep")
    edits = spark.read.parquet(f"{sf001}/post_edits.parquet").collect()
    for e in sorted(edits, key=lambda e: (e["edit_time"], e["edit_id"])):
        old = posts.get(e["post_id"])
        if old and old["user_id"] != e["user_id"]:
            continue
        new = old or {"post_id": e["post_id"], "user_id": e["user_id"], "editor": e["editor"], "issue_time": None, "imgs": [], "audit_label": None,
                      **dict.fromkeys(("like", "comment_num", "pv", "is_delete", "audited", "audit_score"), 0)}
        new |= {c: e[c] for c in ("title", "content", "category", "tags", "issued")}
        new |= {"update_time": e["edit_time"], "word_num": len(re.sub("<[^>]*>", "", e["content"]).strip())}
        if e["issued"] and not new["issue_time"]:
            new["issue_time"] = e["edit_time"]
        posts[e["post_id"]] = new
        action[e["post_id"]] = "update" if e["post_id"] in stored else "insert"
    found = {r["post_id"]: r.asDict() for r in P.post_upsert(spark, sf001).collect()}
    assert {k: r.pop("action") for k, r in found.items()} == action
    assert found == posts
    assert sum(a == "insert" and bool(posts[k]["issue_time"]) for k, a in action.items()) > 2


def test_addresses_meet_their_narrowest_range(spark):
    # Made-up ranges: wide, nested, odd borders, a single address, IPv6, all of IPv6, and two that are no ranges.
    ranges = [("0.0.0.0", "127.255.255.255"), ("10.0.0.3", "10.9.7.250"), ("10.1.1.1", "10.1.1.1"), ("10.1.0.0", "10.1.255.255"),
              ("2001:db8::5", "2001:db8:0:9::1"), ("::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"), ("10.1.1.9", "10.1.1.2"), ("x", None)]
    ips = ["10.0.0.2", "10.0.0.3", "10.1.1.1", "10.1.1.2", "10.9.7.250", "10.9.7.251", "200.1.2.3", "2001:db8::4", "2001:DB8::5", "2001:db8:0:3::",
           "2001:db8:0:9::2", "::ffff:10.1.1.1", "10.1.1", "", None, "10.1.1.1"]
    numbers = [(i, *[int(ipaddress.ip_address(a if ":" in a else f"::ffff:{a}")) for a in r]) for i, r in enumerate(ranges[:7])]

    def narrowest(ip):
        try:
            n = int(ipaddress.ip_address(ip if ":" in ip else f"::ffff:{ip}"))
        except (ValueError, TypeError):
            return None
        return min(((b - a, i) for i, a, b in numbers if a <= n <= b), default=(0, None))[1]

    frame = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(ranges)], "first_ip string, last_ip string, region int")
    logins = spark.createDataFrame(list(enumerate(ips)), "id int, ip string")
    found = {r["id"]: r["region"] for r in L.geo_enrich(logins, frame).collect()}
    assert found == {i: narrowest(ip) for i, ip in enumerate(ips)} and len(set(found.values())) == 7
    assert {r["region"] for r in L.geo_enrich(logins, frame.limit(0)).collect()} == {None}
