"""Every job with a SQL statement of its result equals that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from shoplens.plans import customers, funnel, ingest, items, logins, orders, payments, relations, settlement, urls, visits
from tests.conftest import canonical, data_dir, duck

CASES = {
    "linked_accounts": (relations.linked_accounts, relations.LINKED_ACCOUNTS_SQL),
    "items_also_bought": (relations.items_also_bought, relations.ITEMS_ALSO_BOUGHT_SQL),
    "page_transitions": (visits.page_transitions, visits.PAGE_TRANSITIONS_SQL),
    "abandoned_carts": (customers.abandoned_carts, customers.ABANDONED_CARTS_SQL),
    "user_retention": (customers.user_retention, customers.USER_RETENTION_SQL),
    "shop_daily_report": (customers.shop_daily_report, customers.SHOP_DAILY_REPORT_SQL),
    "payment_outputs": (payments.deliver_payment_outputs, payments.PAYMENT_RECONCILIATION_SQL),
    "ingest_behavior_lines": (ingest.ingest_behavior_lines, ingest.INGEST_BEHAVIOR_LINES_SQL),
    "quarantine_behavior_lines": (ingest.quarantine_behavior_lines,
                                  ingest.QUARANTINE_BEHAVIOR_LINES_SQL),
    "ingest_access_log": (ingest.ingest_access_log, ingest.INGEST_ACCESS_LOG_SQL),
    "quarantine_access_log": (ingest.quarantine_access_log, ingest.QUARANTINE_ACCESS_LOG_SQL),
    "ingest_login_log": (ingest.ingest_login_log, ingest.INGEST_LOGIN_LOG_SQL),
    "quarantine_login_log": (ingest.quarantine_login_log, ingest.QUARANTINE_LOGIN_LOG_SQL),
    "page_view_events": (ingest.page_view_events, ingest.PAGE_VIEW_EVENTS_SQL),
    "payment_events": (ingest.payment_events, ingest.PAYMENT_EVENTS_SQL),
    "item_window_counts": (items.item_window_counts, items.ITEM_WINDOW_COUNTS_SQL),
    "item_window_ranks": (items.item_window_ranks, items.ITEM_WINDOW_RANKS_SQL),
    "hot_items": (items.hot_items, items.HOT_ITEMS_SQL),
    "hot_items_report": (items.hot_items_report, items.HOT_ITEMS_REPORT_SQL),
    "late_behavior_rows": (items.late_behavior_rows, items.LATE_BEHAVIOR_ROWS_SQL),
    "url_window_counts": (urls.url_window_counts, urls.URL_WINDOW_COUNTS_SQL),
    "url_window_ranks": (urls.url_window_ranks, urls.URL_WINDOW_RANKS_SQL),
    "hot_urls": (urls.hot_urls, urls.HOT_URLS_SQL),
    "hot_urls_report": (urls.hot_urls_report, urls.HOT_URLS_REPORT_SQL),
    "late_access_log_rows": (urls.late_access_log_rows, urls.LATE_ACCESS_LOG_ROWS_SQL),
    "login_failure_warnings": (logins.login_failure_warnings, logins.LOGIN_FAILURE_WARNINGS_SQL),
    "login_warning_user_counts": (logins.login_warning_user_counts,
                                  logins.LOGIN_WARNING_USER_COUNTS_SQL),
    "login_attack_sources": (logins.login_attack_sources, logins.LOGIN_ATTACK_SOURCES_SQL),
    "login_breakin_alerts": (logins.login_breakin_alerts, logins.LOGIN_BREAKIN_ALERTS_SQL),
    "web_visits": (visits.web_visits, visits.WEB_VISITS_SQL),
    "item_purchase_funnel": (funnel.item_purchase_funnel, funnel.ITEM_PURCHASE_FUNNEL_SQL),
    "order_settlement": (settlement.order_settlement, settlement.ORDER_SETTLEMENT_SQL),
    "order_timeout_outcomes": (orders.order_timeout_outcomes, orders.ORDER_TIMEOUT_OUTCOMES_SQL),
    "orders_paid": (orders.orders_paid, orders.ORDERS_PAID_SQL),
    "orders_timed_out": (orders.orders_timed_out, orders.ORDERS_TIMED_OUT_SQL),
    "order_outcome_daily_counts": (orders.order_outcome_daily_counts,
                                   orders.ORDER_OUTCOME_DAILY_COUNTS_SQL),
    "payment_reconciliation": (payments.payment_reconciliation,
                               payments.PAYMENT_RECONCILIATION_SQL),
    "tx_matched": (payments.tx_matched, payments.TX_MATCHED_SQL),
    "tx_unmatched_payments": (payments.tx_unmatched_payments, payments.TX_UNMATCHED_PAYMENTS_SQL),
    "tx_unmatched_receipts": (payments.tx_unmatched_receipts, payments.TX_UNMATCHED_RECEIPTS_SQL),
    "tx_superseded_events": (payments.tx_superseded_events, payments.TX_SUPERSEDED_EVENTS_SQL),
    "reconciliation_status_counts": (payments.reconciliation_status_counts,
                                     payments.RECONCILIATION_STATUS_COUNTS_SQL),
    "tx_pairs_unique_ids": (payments.tx_pairs_unique_ids, payments.TX_PAIRS_UNIQUE_IDS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    got = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert sorted(got.columns) == sorted(expected.columns)
    assert canonical(got, list(got.columns)) == canonical(expected, list(got.columns))
