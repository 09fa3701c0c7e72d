"""Golden cases: small inputs built here, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.reports import item_report, url_report
from shoplens.operators.reconcile import reconcile
from shoplens.plans import items, logins, orders, urls
from shoplens.sources import lines as L

BEHAVIOR_SAMPLE_OTHERS = [1715, 111477, 176722, 321683, 534083, 1256540, 2244074, 3076029,
                          3255022, 3611281, 3887779, 4625350, 5109495]


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "seq bigint, value string")


@pytest.fixture
def behavior_sample(spark):
    rows = [f"{543462 + i},4541271,2520377,pv,1511658000" for i in range(4)]
    rows.append("662867,4541271,2520377,pv,1511658001")
    rows.append("561558,4541271,2520377,buy,1511658000")
    rows += [f"{100 + i},{item},1464116,pv,1511658000" for i, item in
             enumerate(BEHAVIOR_SAMPLE_OTHERS)]
    return _lines(spark, rows)


def test_behavior_sample_rankings(spark, behavior_sample):
    views = L.page_views(L.behavior_events(behavior_sample))
    assert views.count() == 18
    counts = items.item_window_counts_of(views)
    assert counts.count() == 168
    ends = sorted(r[0] for r in counts.select("window_end").distinct().collect())
    assert ends == list(range(1511658300, 1511661601, 300))
    top = items.hot_items_of(views).orderBy("window_end", "rank").collect()
    assert len(top) == 36
    for i in range(0, 36, 3):
        assert [(r.item_id, r.view_count) for r in top[i:i + 3]] == [
            (4541271, 5), (1715, 1), (111477, 1)]


def test_behavior_sample_first_report(spark, behavior_sample):
    views = L.page_views(L.behavior_events(behavior_sample))
    report = item_report(items.hot_items_of(views)).orderBy("window_end").first().report
    assert report == ("====================\n"
                      "时间: 2017-11-26 01:05:00.0\n"
                      "No.1: 商品ID=4541271浏览量=5\n"
                      "No.2: 商品ID=1715浏览量=1\n"
                      "No.3: 商品ID=111477浏览量=1\n"
                      "==============================\n")


def test_access_log_sample(spark):
    hits = L.access_events(_lines(spark, [
        "83.149.9.216 - - 17/05/2015:10:05:56 +0000 GET /favicon.ico"]))
    row = hits.first()
    assert (row.ip, row.user_id, row.event_time, row.method, row.url) == (
        "83.149.9.216", "-", 1431857156, "GET", "/favicon.ico")
    counts = urls.url_window_counts_of(hits)
    ends = sorted(r[0] for r in counts.select("window_end").collect())
    assert ends == list(range(1431857160, 1431857756, 5))
    first = url_report(urls.hot_urls_of(hits)).orderBy("window_end").first().report
    assert first == ("=======================\n"
                     "时间: 2015-05-17 10:06:00.0\n"
                     "No1:  URL=/favicon.ico  流量=1\n"
                     "====================================\n")


def test_behavior_parsing_edge_cases(spark):
    # Made-up lines covering the malformed shapes a behaviour feed can carry.
    values = [
        " 10010240 ,\t3280679, 4388484 , cart,1772409614 ",   # padded fields
        "10203264,1422237,1918094,pv,1772409774,app",         # extra trailing field
        "1,2,3,pv,5,,,",                                       # trailing empty pieces
        "1,2,3,pv,,,",                                         # too few after trailing drop
        "",                                                    # empty line
        "user_id,item_id,category_id,behavior,timestamp",      # header
        "u10169088,4643610,4571158,pv,1772410032",             # non-numeric user
        "﻿1,2,3,pv,4",                                    # byte-order mark
        "1,2,3000000000,pv,4",                                 # category beyond int range
        "1,2,3,,0",                                            # empty behaviour, time 0
        "+1,-2,3,PV,4",                                        # signs, upper-case behaviour
        "1,2,3,pv,1.5",                                        # decimal time
    ]
    parsed = {r.seq: r for r in L.parse_behavior(_lines(spark, values)).collect()}
    reasons = [parsed[i].reason for i in range(len(values))]
    assert reasons == [None, None, None, "fields", "fields", "number", "number", "number",
                       "number", None, None, "number"]
    assert (parsed[0].user_id, parsed[0].item_id, parsed[0].behavior) == (10010240, 3280679, "cart")
    assert (parsed[9].behavior, parsed[9].event_time) == ("", 0)
    assert (parsed[10].user_id, parsed[10].item_id, parsed[10].behavior) == (1, -2, "PV")


def test_access_parsing_edge_cases(spark):
    # Made-up access-log lines with the damage the feed is known to carry.
    values = [
        "10.0.0.1 - - 2/3/2026:9:5:6 +0000 GET /a",            # unpadded time
        "10.0.0.1 - - 02/Mar/2026:09:05:06 +0000 GET /a",       # month name
        "10.0.0.1 - - 35/03/2026:09:05:06 +0000 GET /a",        # impossible day
        "10.0.0.1 - - 29/02/2026:09:05:06 +0000 GET /a",        # not a leap year
        "10.0.0.1  - - 02/03/2026:09:05:06 +0000 GET /a",       # doubled space shifts fields
        "10.0.0.1 member7",                                     # stops after the user
        "10.0.0.1 - - 02/03/2026:09:05:06 +0800 get /Search?q=café 200 512",
        "10.0.0.1 - - 02/03/2026:24:00:00 +0000 GET /a",        # hour out of range
        "10.0.0.1 - - 02/03/2026:23:59:60 +0000 GET /a",        # second out of range
        "10.0.0.1 - - 002/03/2026:09:05:06 +0000 GET /a",       # three-digit day
        "",
    ]
    parsed = {r.seq: r for r in L.parse_access_log(_lines(spark, values)).collect()}
    assert [parsed[i].reason for i in range(len(values))] == [
        None, "time", "time", "time", "time", "fields", None, "time", "time", "time", "fields"]
    assert parsed[0].event_time == 1772442306
    assert (parsed[6].method, parsed[6].url, parsed[6].event_time) == ("get", "/Search?q=café",
                                                                        1772442306)


def test_login_parsing_edge_cases(spark):
    # Made-up login lines.
    values = ["1,10.0.0.1,fail,100", " 2 ,10.0.0.2, FAIL ,101,Mozilla/5.0", "admin,1.1.1.1,fail,5",
              "3,1.1.1.1,fail,1772412678.5", "3,1.1.1.1,fail", ""]
    parsed = {r.seq: r for r in L.parse_login(_lines(spark, values)).collect()}
    assert [parsed[i].reason for i in range(6)] == [None, None, "number", "number", "fields",
                                                    "fields"]
    assert (parsed[1].user_id, parsed[1].event_type) == (2, "FAIL")


def _logins(spark, rows):
    return spark.createDataFrame([(i, u, t, ts) for i, (u, t, ts) in enumerate(rows)],
                                 "seq bigint, user_id bigint, event_type string, event_time bigint")


def test_login_sample(spark):
    rows = [(1, "fail", 1558430842), (1, "success", 1558430846), (1, "fail", 1558430843),
            (1, "fail", 1558430844), (2, "success", 1558430845)]
    got = sorted((r.user_id, r.first_fail_time, r.last_fail_time)
                 for r in logins.failure_warnings(_logins(spark, rows)).collect())
    assert got == [(1, 1558430842, 1558430843), (1, 1558430843, 1558430844)]


@pytest.mark.parametrize("rows,expected", [
    ([(1, "fail", 0), (1, "success", 1), (1, "fail", 2)], 0),
    ([(1, "fail", 0), (1, "fail", 9)], 1),
    ([(1, "fail", 0), (1, "fail", 10)], 0),
    ([(1, "fail", 599), (1, "fail", 600), (1, "fail", 601)], 2),
])
def test_login_edges(spark, rows, expected):
    assert logins.failure_warnings(_logins(spark, rows), bucket=600).count() == expected


def _orders(spark, rows):
    return spark.createDataFrame([(i, o, t, ts) for i, (o, t, ts) in enumerate(rows)],
                                 "seq bigint, order_id bigint, event_type string, event_time bigint")


def test_order_sample(spark):
    rows = [(1, "create", 1558430842), (2, "create", 1558430843), (2, "other", 1558430845),
            (2, "pay", 1558430850), (1, "pay", 1558431920)]
    got = sorted((r.order_id, r.result_msg, r.pay_time)
                 for r in orders.outcomes(_orders(spark, rows)).collect())
    assert got == [(1, "timeout", None), (2, "pay successfully", 1558430850)]


@pytest.mark.parametrize("rows,expected", [
    ([(1, "create", 0), (1, "pay", 899)], [("pay successfully", 899)]),
    ([(1, "create", 0), (1, "pay", 900)], [("timeout", None)]),
    ([(1, "create", 0), (1, "pay", 1), (1, "pay", 2)], [("pay successfully", 1)]),
    ([(1, "create", 0), (1, "create", 1), (1, "pay", 2)],
     [("pay successfully", 2), ("pay successfully", 2)]),
    ([(1, "pay", 0), (1, "create", 1)], [("timeout", None)]),
    ([(1, "create", 7199), (1, "pay", 7201)], [("pay successfully", 7201)]),
])
def test_order_edges(spark, rows, expected):
    got = sorted((r.result_msg, r.pay_time) for r in
                 orders.outcomes(_orders(spark, rows), bucket=7200).collect())
    assert got == sorted(expected)


def _pays_receipts(spark, pays, receipts):
    p = spark.createDataFrame(pays, "seq bigint, order_id bigint, event_type string, "
                                    "tx_id string, event_time bigint")
    r = spark.createDataFrame(receipts, "seq bigint, tx_id string, pay_channel string, "
                                        "event_time bigint")
    return p.where(F.col("tx_id") != ""), r


def test_reconciliation_sample(spark):
    pays, receipts = _pays_receipts(spark, [
        (0, 1, "create", "", 1558430842), (1, 2, "create", "", 1558430843),
        (2, 1, "pay", "111", 1558430844), (3, 2, "pay", "222", 1558430845),
        (4, 3, "create", "", 1558430849), (5, 3, "pay", "333", 1558430849)],
        [(0, "111", "wechat", 1558430847), (1, "222", "alipay", 1558430848),
         (2, "444", "alipay", 1558430850)])
    got = sorted((r.tx_id, r.status) for r in reconcile(pays, receipts).collect())
    assert got == [("111", "matched"), ("222", "matched"), ("333", "unmatched_payment"),
                   ("444", "unmatched_receipt")]


@pytest.mark.parametrize("events,expected", [
    ([("r", 0), ("p", 3)], ["matched"]),
    ([("p", 0), ("r", 4)], ["unmatched_payment", "unmatched_receipt"]),
    ([("p", 0), ("p", 1), ("r", 2)], ["matched", "superseded"]),
    ([("p", 0), ("r", 1), ("r", 2)], ["matched", "unmatched_receipt"]),
    ([("p", 0), ("r", 1), ("p", 2), ("r", 5)], ["matched", "matched"]),
])
def test_reconciliation_edges(spark, events, expected):
    pays = [(i, 1, "pay", "t", ts) for i, (side, ts) in enumerate(events) if side == "p"]
    recs = [(i, "t", "card", ts) for i, (side, ts) in enumerate(events) if side == "r"]
    p, r = _pays_receipts(spark, pays or [(99, 1, "pay", "", 0)], recs or [])
    assert sorted(x.status for x in reconcile(p, r).collect()) == sorted(expected)
