"""Legacy column-oriented staging copies read back as rows."""

import datetime as dt
import json

from feedstar.sources.layers import staged_items_from_column_json


def test_column_json_round_trip(spark, tmp_path):
    # An invented staging copy in the column-oriented layout.
    doc = {
        "title": {"0": "Заголовок А", "1": "B & C", "2": None},
        "category": {"0": "Мир", "1": "", "2": "Спорт"},
        "pubdate": {"0": "Fri, 30 Dec 2022 10:15 +0300", "1": "Thu, 29 Dec 2022 09:00:00 GMT", "2": None},
        "site": {"0": "Лента", "1": "Лента", "2": "ТАСС"},
    }
    (tmp_path / "staged.json").write_text(json.dumps(doc, ensure_ascii=False), encoding="utf-8")
    rows = staged_items_from_column_json(spark, str(tmp_path), 3, dt.datetime(2022, 12, 30, 9)).collect()
    got = sorted((r["item_pos"], r["title"], r["category"], r["pubdate"], r["site"], r["batch_id"]) for r in rows)
    assert got == [
        (0, "Заголовок А", "Мир", "Fri, 30 Dec 2022 10:15 +0300", "Лента", 3),
        (1, "B & C", "", "Thu, 29 Dec 2022 09:00:00 GMT", "Лента", 3),
        (2, None, "Спорт", None, "ТАСС", 3),
    ]


def test_registry_json_keeps_key_order(spark, tmp_path):
    from feedstar.sources.registry import read_registry, read_registry_json

    # An invented registry file: site -> [url, saved cursor].
    text = ('{"Северный Вестник": ["https://north.example/rss", ""], '
            '"NORTH WIRE": ["https://wire.example/rss", "Последний заголовок"], '
            '"ТРИ РЕКИ": ["https://rivers.example/rss", ""]}')
    (tmp_path / "sites.json").write_text(text, encoding="utf-8")
    reg = read_registry_json(spark, str(tmp_path / "sites.json"))
    rows = sorted((r["site_ord"], r["site"], r["url"], r["last_title"]) for r in reg.collect())
    assert rows == [(0, "Северный Вестник", "https://north.example/rss", ""),
                    (1, "NORTH WIRE", "https://wire.example/rss", "Последний заголовок"),
                    (2, "ТРИ РЕКИ", "https://rivers.example/rss", "")]
    loaded = {r["site"]: (r["cursor"], r["loaded"]) for r in read_registry(reg).collect()}
    assert loaded["NORTH WIRE"] == ("Последний заголовок", True) and loaded["ТРИ РЕКИ"] == (None, False)
