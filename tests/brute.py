"""A plain-Python, row-by-row statement of the feed and load rules, for tests only.

It shares no code with the library: XML goes through ``xml.etree``, dates through
``datetime``, and every order is an explicit Python sort.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

CATCH_ALL = "Всякое другое"
ITEM_RE = re.compile(r"<item(?:\s[^>]*)?>.*?</item\s*>", re.S)
MONTHS = {m: i + 1 for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())}
PUB_RE = re.compile(r"^[^,]*, (\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2})(?::(\d{2}))?(?: \S+)?$")


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def parse_pubdate(text):
    if text is None:
        return None
    norm = re.sub(r"\s+", " ", text).strip(" ")
    norm = re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", norm)
    m = PUB_RE.match(norm)
    if not m or m.group(2) not in MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(3)), MONTHS[m.group(2)], int(m.group(1)), int(m.group(4)), int(m.group(5)),
                           int(m.group(6) or 0))
    except ValueError:
        return None


def weekday_token(text):
    if text is None or "," not in text:
        return None
    return text.split(",", 1)[0]


def parse_item(xml: str):
    """(title, category, pubdate, malformed, text)."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None, None, None, True, None
    found = {}
    for child in root:
        tag = child.tag.lower() if isinstance(child.tag, str) else ""
        if tag in ("title", "category", "pubdate") and tag not in found:
            found[tag] = "".join(child.itertext())
    return found.get("title"), found.get("category"), found.get("pubdate"), False, "".join(root.itertext())


def snapshots(tables_dir: str) -> list[dict]:
    seen, out = set(), []
    for s in table(tables_dir, "feed_snapshots"):
        if s["snapshot_id"] in seen:
            continue
        seen.add(s["snapshot_id"])
        out.append(s)
    return out


def items(tables_dir: str) -> list[dict]:
    rows = []
    for s in snapshots(tables_dir):
        if s["xml"] is None:
            continue
        for pos, piece in enumerate(ITEM_RE.findall(s["xml"])):
            title, cat, pub, bad, text = parse_item(piece)
            rows.append(dict(snapshot_id=s["snapshot_id"], batch_id=s["batch_id"], site=s["site"],
                             fetched_at=s["fetched_at"], item_pos=pos, title=title, category=cat, pubdate=pub,
                             malformed=bad, item_text=text, item_xml=piece))
    return rows


def reason(it):
    if it["malformed"]:
        return "malformed"
    if it["title"] is None:
        return "no_title"
    if parse_pubdate(it["pubdate"]) is None:
        return "bad_pubdate"
    return None


def registry_cursors(tables_dir: str) -> dict:
    return {r["site"]: (r["last_title"] or None) for r in table(tables_dir, "feed_registry")}


def snapshot_cursors(tables_dir: str, blank: bool = False) -> dict:
    """snapshot_id -> (top_title, cursor)."""
    its = items(tables_dir)
    top = {}
    for it in sorted(its, key=lambda r: r["item_pos"]):
        if not it["malformed"] and it["title"] is not None and it["snapshot_id"] not in top:
            top[it["snapshot_id"]] = it["title"]
    saved = {} if blank else registry_cursors(tables_dir)
    out = {}
    by_site = {}
    for s in snapshots(tables_dir):
        by_site.setdefault(s["site"], []).append(s)
    for site, snaps in by_site.items():
        last = saved.get(site)
        for s in sorted(snaps, key=lambda r: (r["fetched_at"], r["snapshot_id"])):
            out[s["snapshot_id"]] = (top.get(s["snapshot_id"]), last)
            if top.get(s["snapshot_id"]) is not None:
                last = top[s["snapshot_id"]]
    return out


def kept_items(tables_dir: str, blank: bool = False) -> list[dict]:
    cursors = snapshot_cursors(tables_dir, blank)
    its = items(tables_dir)
    stop = {}
    for it in its:
        cursor = cursors[it["snapshot_id"]][1]
        if cursor is not None and it["title"] == cursor:
            stop[it["snapshot_id"]] = min(stop.get(it["snapshot_id"], 10**9), it["item_pos"])
    return [it for it in its if it["item_pos"] < stop.get(it["snapshot_id"], 10**9)]


def unify(category, aliases, allowed):
    mapped = aliases.get(category, category)
    return mapped if mapped in allowed else CATCH_ALL


def load_key(site_ord):
    def key(r):
        o = site_ord.get(r["site"])
        return (r["fetched_at"], o is None, -(o or 0), r["site"], r["item_pos"])
    return key


def build_star(rows, tables_dir, categories=None, sites=None, last_id=0):
    """Facts (id, category_num, category, site_num, site, date_and_time, date_of_week)."""
    reg = table(tables_dir, "feed_registry")
    site_ord = {r["site"]: r["site_ord"] for r in reg}
    aliases = {a["alias"]: a["target"] for a in table(tables_dir, "category_aliases")}
    allowed = {a["name"] for a in table(tables_dir, "allowed_categories")}
    first = {}
    for r in sorted(rows, key=load_key(site_ord)):
        ident = (r["title"], r["category"], r["pubdate"], r["site"])
        first.setdefault(ident, r)
    loaded = sorted(first.values(), key=load_key(site_ord))
    cat_ids, site_ids = dict(categories or {}), dict(sites or {})
    next_cat = max(cat_ids.values(), default=-1) + 1
    next_site = max(site_ids.values(), default=-1) + 1
    facts = []
    for i, r in enumerate(loaded):
        cat = unify(r["category"], aliases, allowed)
        if cat not in cat_ids:
            cat_ids[cat] = next_cat
            next_cat += 1
        if r["site"] not in site_ids:
            site_ids[r["site"]] = next_site
            next_site += 1
        facts.append((last_id + i + 1, cat_ids[cat], cat, site_ids[r["site"]], r["site"],
                      parse_pubdate(r["pubdate"]), weekday_token(r["pubdate"])))
    return facts


def dimension(tables_dir: str, name: str, col: str) -> dict:
    out = {}
    for r in table(tables_dir, name):
        if r[col] is not None and r["id"] is not None:
            out[r[col]] = min(out.get(r[col], r["id"]), r["id"])
    return out


def initial_load(tables_dir: str):
    rows = [it for it in kept_items(tables_dir, blank=True) if reason(it) is None]
    return build_star(rows, tables_dir)


def incremental_load(tables_dir: str):
    rows = [it for it in kept_items(tables_dir) if reason(it) is None]
    last = max((f["id"] for f in table(tables_dir, "news_facts")), default=0)
    return build_star(rows, tables_dir, dimension(tables_dir, "news_categories", "category"),
                      dimension(tables_dir, "news_sites", "site"), last)


def rebuild_from_staging(tables_dir: str):
    seen, rows = set(), []
    for r in table(tables_dir, "news_items"):
        key = (r["batch_id"], r["site"], r["item_pos"])
        if key in seen:
            continue
        seen.add(key)
        if r["title"] is not None and parse_pubdate(r["pubdate"]) is not None:
            rows.append(r)
    return build_star(rows, tables_dir)
