"""Declared schemas of the input tables.

Columns are checked against these before any job writes anything; a
missing or mistyped column fails the job up front.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D, T, B, F = StringType(), LongType(), DateType(), TimestampNTZType(), BooleanType(), DoubleType()

SNAPSHOTS = _struct(
    ("day", D),
    ("companyid", S),
    ("companyname", S),
    ("uen", S),
    ("entity_code", S),
    ("staff_grouping", S),
    ("companystatus", S),
    ("tier", S),
    ("accounting_software", S),
    ("accounting_client_status", S),
    ("incorp_l_6mos", B),
    ("dormant", B),
    ("adhoc", B),
    ("createdat", T),
    ("incorporation_date", D),
    ("last_filed_fye", D),
    ("next_fye_to_file", S),
    ("recon_24h", L),
    ("sb_max_trans_dt", T),
    ("r_max_createdat", T),
    ("bsm_createdat", T),
    ("transactiondate", T),
    ("max_statement", T),
    ("sb_max_recon_trans_dt", T),
    ("sb_stock_l_3mos", L),
    ("sb_stock_m_3mos", L),
    ("xero_stock_l_3mos", L),
    ("xero_stock_m_3mos", L),
    ("invoice_amount_re", F),
    ("invoice_amount_re_acc", F),
    ("invoice_amount_ot", F),
    ("invoice_amount_ot_disc", F),
    ("receipts_in_inbox_coding_engine", L),
    ("receipts_in_inbox_dext", L),
    ("receipts_in_inbox_hubdoc", L),
    ("doc_count", L),
    ("l_1_month_bucket", L),
    ("b_1_3_months_bucket", L),
    ("b_3_6_months_bucker", L),
    ("b_6_12_months_bucket", L),
    ("m_12_months_bucket", L),
    ("nd_cnt_active", L),
    ("ptf_lead_name", S),
    ("a_tl_name", S),
    ("loaded_at", T),
)

CLIENTS = _struct(
    ("companyid", S),
    ("entitycode", S),
    ("exemption", S),
    ("reason_exemption", S),
    ("is_core_client", S),
    ("cessation_date", T),
)

SUBSCRIPTIONS = _struct(
    ("subscription_id", L),
    ("company", S),
    ("type", S),
    ("internalname", S),
    ("original_status", S),
    ("company_status", S),
    ("created_at", T),
)

TEMPLATES = _struct(
    ("template_id", S),
    ("system_message", S),
    ("user_template", S),
    ("json_format", S),
    ("model_name", S),
    ("temperature", F),
    ("created_at", T),
)

REPLIES = _struct(
    ("reply_id", L),
    ("run_date", D),
    ("staff_grouping", S),
    ("template_id", S),
    ("requested_at", T),
    ("content", S),
    ("error", S),
)

CALLS = _struct(
    ("call_id", L),
    ("run_date", D),
    ("staff_grouping", S),
    ("template_id", S),
    ("scheduled_at", T),
    ("requested_at", T),
    ("replied_at", T),
    ("content", S),
    ("error", S),
)

TABLES = {
    "portfolio_snapshots": SNAPSHOTS,
    "client_attributes": CLIENTS,
    "subscriptions": SUBSCRIPTIONS,
    "prompt_templates": TEMPLATES,
    "model_replies": REPLIES,
    "model_calls": CALLS,
}
