"""The daily extract: today's snapshot rows, enriched and projected.

The current-row filter is a plain predicate on stored columns, so it
reaches the Parquet scan (and partition pruning when the snapshot is
stored by day). The reconciliation aggregate is computed over the whole
history but only on three columns, with partial aggregation before the
shuffle, so the placeholder registration number shared by many
companies costs one row per task rather than one row per snapshot row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import classify as C
from filing_triage.functions import text
from filing_triage.rules import DEFAULT_RULES, Rules

WORKLIST_COLUMNS = [
    "staff_grouping",
    "company_name",
    "company_id",
    "uen",
    "plan",
    "next_fye_to_file",
    "accountant",
    "accounting_clients_software",
    "latest_created_receipt_date",
    "latest_bank_statement_bsm_date",
    "unreconciled_statements_housebooks",
    "unreconciled_statements_xero",
    "eot_extension",
]


def team_and_entity(rules: Rules = DEFAULT_RULES) -> Column:
    """The entity and team part of the current-row filter (exact text)."""
    return (F.col("entity_code") == rules.entity) & F.col("staff_grouping").isin(*rules.groups)


def current_rows(snapshots: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Snapshot rows of one day, one entity and the chosen teams; repeats kept."""
    return snapshots.where((F.col("day") == C.as_date(as_of)) & team_and_entity(rules))


def current_rows_by_day(snapshots: DataFrame, rules: Rules = DEFAULT_RULES,
                        first: dt.date | None = None, last: dt.date | None = None,
                        days: DataFrame | None = None) -> DataFrame:
    """Current rows of every day in a range, each tagged with ``as_of`` = its day.

    Running the daily extract for many days at once this way shares one
    scan and one shuffle between all days. ``days`` (a ``day`` column)
    restricts it to the listed days.
    """
    cond = team_and_entity(rules)
    if first is not None:
        cond = cond & (F.col("day") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("day") <= F.lit(last))
    rows = snapshots.where(cond)
    if days is not None:
        rows = rows.join(days.select("day").distinct(), "day", "left_semi")
    return rows.withColumn("as_of", F.col("day"))


def last_reconciliation(snapshots: DataFrame) -> DataFrame:
    """Latest day with a reconciliation per registration number, whole history.

    One row per distinct ``uen``, NULL included; ``recon_xero`` is NULL when
    no row of that number had ``recon_24h > 0``.
    """
    return snapshots.groupBy("uen").agg(
        F.max(F.when(F.col("recon_24h") > 0, F.col("day"))).alias("recon_xero"))


def reconciled_numbers(snapshots: DataFrame) -> DataFrame:
    """Only the registration numbers that were ever reconciled, with their latest day.

    Enough for a left join, where the others give NULL anyway; the filter
    reaches the scan.
    """
    return (snapshots.where(F.col("recon_24h") > 0).where(F.col("uen").isNotNull())
            .groupBy("uen").agg(F.max("day").alias("recon_xero")))


def join_last_reconciliation(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each current row with the latest reconciliation day of its ``uen``.

    Never multiplies rows: the right side has one row per ``uen``. A NULL
    ``uen`` matches nothing.
    """
    recon = reconciled_numbers(snapshots).withColumnRenamed("uen", "_recon_uen")
    return (current.join(recon, current["uen"] == recon["_recon_uen"], "left")
            .drop("_recon_uen")
            .withColumnRenamed("recon_xero", "latest_reconciliation_date_xero_xero_client"))


def join_client_attributes(current: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join on company and entity, exact text; repeats on the right multiply rows."""
    attrs = clients.withColumnRenamed("companyid", "_client_companyid")
    cond = ((current["companyid"] == attrs["_client_companyid"])
            & (current["entity_code"] == attrs["entitycode"]))
    return current.join(attrs, cond, "left").drop("_client_companyid")


def client_defaults(joined: DataFrame) -> DataFrame:
    """Missing exemption and core-client flags become 'No'; cessation cut to a date."""
    return (joined
            .withColumn("exemption", F.coalesce(F.col("exemption"), F.lit("No")))
            .withColumn("is_core_client", F.coalesce(F.col("is_core_client"), F.lit("No")))
            .withColumn("cessation_date", F.to_date(F.col("cessation_date"))))


def live_subscriptions(subscriptions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subscriptions neither of whose statuses is dead (exact text, NULL statuses rejected)."""
    return subscriptions.where(
        F.col("original_status").isNotNull()
        & ~F.col("original_status").isin(*rules.dead_original_statuses)
        & F.col("company_status").isNotNull()
        & ~F.col("company_status").isin(*rules.dead_company_statuses)
    )


def eligible_extensions(subscriptions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live filing-extension subscriptions (exact text)."""
    return live_subscriptions(subscriptions, rules).where(
        (F.col("type") == rules.extension_type) & (F.col("internalname") == rules.extension_product))


def extension_holders(subscriptions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each company with an eligible extension once, as ``_ext_company``."""
    return (eligible_extensions(subscriptions, rules)
            .select(F.col("company").alias("_ext_company")).distinct())


def join_extension(current: DataFrame, subscriptions: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each current row paired with every eligible extension of its company, or once without."""
    ext = (eligible_extensions(subscriptions, rules)
           .select("subscription_id", F.col("company").alias("_ext_company"),
                   F.col("internalname").alias("eot_extension")))
    return (current.join(ext, current["companyid"] == ext["_ext_company"], "left")
            .drop("_ext_company"))


def worklist_projection(rows: DataFrame, rules: Rules = DEFAULT_RULES,
                        keys: tuple[str, ...] = ()) -> DataFrame:
    """The worklist columns of extension-joined snapshot rows."""
    return rows.select(
        *keys,
        "staff_grouping",
        F.col("companyname").alias("company_name"),
        F.col("companyid").alias("company_id"),
        "uen",
        C.billing_plan(F.col("tier"), rules).alias("plan"),
        "next_fye_to_file",
        F.col("a_tl_name").alias("accountant"),
        C.software_label(F.col("accounting_software"), rules).alias("accounting_clients_software"),
        F.col("r_max_createdat").alias("latest_created_receipt_date"),
        F.col("bsm_createdat").alias("latest_bank_statement_bsm_date"),
        C.unreconciled(F.col("sb_stock_l_3mos"), F.col("sb_stock_m_3mos"))
        .alias("unreconciled_statements_housebooks"),
        C.unreconciled(F.col("xero_stock_l_3mos"), F.col("xero_stock_m_3mos"))
        .alias("unreconciled_statements_xero"),
        "eot_extension",
    )


def distinct_worklist(current: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES,
                      keys: tuple[str, ...] = ()) -> DataFrame:
    """The worklist's distinct rows per team, without joining every subscription.

    Every eligible extension carries the same product name, so after
    deduplication a row only needs to know whether its company holds one.
    Rows are deduplicated first (map-side, so copies collapse before the
    shuffle) and joined one-to-one to the distinct extension holders:
    the same rows as deduplicating the full join, without its fan-out.
    """
    rows = worklist_projection(current.withColumn("eot_extension", F.lit(None).cast("string")),
                               rules, keys).drop("eot_extension").dropDuplicates()
    holders = extension_holders(subscriptions, rules)
    joined = rows.join(holders, rows["company_id"] == holders["_ext_company"], "left")
    eot = F.when(F.col("_ext_company").isNotNull(), F.lit(rules.extension_product))
    return joined.select(*keys, *[eot.alias(c) if c == "eot_extension" else F.col(c)
                                  for c in WORKLIST_COLUMNS])


def worklist(snapshots: DataFrame, subscriptions: DataFrame, as_of: dt.date,
             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The twelve-column worklist per team for ``as_of``, extensions attached.

    Client attributes never reach these columns, so they are not joined:
    their duplicates would only add rows that deduplication removes.
    """
    current = current_rows(snapshots, as_of, rules)
    return worklist_projection(join_extension(current, subscriptions, rules), rules)


def worklist_by_day(snapshots: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES,
                    first: dt.date | None = None, last: dt.date | None = None,
                    days: DataFrame | None = None) -> DataFrame:
    """The worklist of every day in a range at once, keyed by ``as_of``."""
    current = current_rows_by_day(snapshots, rules, first, last, days)
    return worklist_projection(join_extension(current, subscriptions, rules), rules, ("as_of",))


def extract_by_group(snapshots: DataFrame, subscriptions: DataFrame, as_of: dt.date,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The worklist of all listed teams in one pass, labelled ``df_<position>``.

    The label comes from the team's 1-based position in the group list,
    computed per row without a join.
    """
    groups = F.array(*[F.lit(g) for g in rules.groups])
    rows = worklist(snapshots, subscriptions, as_of, rules)
    position = F.array_position(groups, F.col("staff_grouping"))
    return rows.select(F.concat(F.lit("df_"), position.cast("string")).alias("frame"), "*")


# Snapshot columns that the full profile repeats under the names dashboards use.
LATEST_ACTIVITY = {
    "latest_created_receipt_creation_dt": "r_max_createdat",
    "latest_bank_statement_bsm_creation_dt": "bsm_createdat",
    "latest_bank_transaction_sb_transaction_dt": "sb_max_trans_dt",
    "latest_reconciliation_sb_transaction_dt": "sb_max_recon_trans_dt",
    "latest_bank_transaction_xero_account_transaction": "transactiondate",
    "latest_bank_transaction_xero_ui_path": "max_statement",
}
PROFILE_COLUMNS = ["company_id", "loaded_at", "staff_grouping", "status", "exemption",
                   "is_core_client", "cessation_date", "plan", "nd", "accounting_clients_software",
                   "company_accounting_status", "active_or_not", "active_category_breakdown",
                   "not_active_category_breakdown", "invoice_amount_re_nonacc", "accountant",
                   "latest_reconciliation_date_xero_xero_client"]
FULL_PROFILE_COLUMNS = [
    "company_id", "loaded_at", "staff_grouping", "companyname", "exemption", "reason_exemption",
    "is_core_client", "entity_code", "uen", "status", "plan", "accounting_client_status", "createdat",
    "incorporation_date", "last_filed_fye", "next_fye_to_file", "invoice_amount_re",
    "invoice_amount_re_nonacc", "invoice_amount_ot", "invoice_amount_ot_disc",
    "receipts_in_inbox_coding_engine", "receipts_in_inbox_dext", "receipts_in_inbox_hubdoc",
    "doc_count", "l_1_month_bucket", "b_1_3_months_bucket", "b_3_6_months_bucker",
    "b_6_12_months_bucket", "m_12_months_bucket", "sb_stock_l_3mos", "xero_stock_l_3mos", "nd",
    "cessation_date", "ptf_lead_name", "accountant", "accounting_clients_software",
    "company_accounting_status", "accounting_software", "r_max_createdat", "bsm_createdat",
    "transactiondate", "max_statement", "sb_max_trans_dt", "sb_stock_m_3mos", "xero_stock_m_3mos",
    *LATEST_ACTIVITY, "latest_reconciliation_date_xero_xero_client", "active_or_not",
    "active_category_breakdown", "not_active_category_breakdown"]


def full_company_profile(snapshots: DataFrame, clients: DataFrame, as_of: dt.date,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Everything known of today's companies: classes, dates, documents, amounts, latest activity.

    Repeated snapshot rows and repeated client attributes each give rows of their own.
    """
    current = current_rows(snapshots, as_of, rules)
    rows = client_defaults(join_client_attributes(current, clients))
    rows = join_last_reconciliation(rows, snapshots)
    rows = C.with_classes(rows, as_of, rules)
    return rows.withColumns({
        "company_id": F.col("companyid"),
        "status": F.col("companystatus"),
        "plan": C.billing_plan(F.col("tier"), rules),
        "nd": C.nd_flag(F.col("nd_cnt_active")),
        "accounting_clients_software": C.software_label(F.col("accounting_software"), rules),
        "invoice_amount_re_nonacc": F.col("invoice_amount_re_acc"),
        "accountant": F.col("a_tl_name"),
        **{name: F.col(source) for name, source in LATEST_ACTIVITY.items()},
    }).select(*FULL_PROFILE_COLUMNS)


def company_profile(snapshots: DataFrame, clients: DataFrame, as_of: dt.date,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The classified profile of today's companies, before the worklist projection."""
    return full_company_profile(snapshots, clients, as_of, rules).select(*PROFILE_COLUMNS)


def plan_audit(latest: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Products that only a company's plan has, or only its live subscriptions.

    ``latest`` holds one row per current company. Names are compared without
    outer white space and case.
    """
    products = [*rules.tier_yearly, *rules.tier_monthly]
    parts = F.transform(F.split("tier", ","), text.plain)
    planned = latest.select("companyid", "staff_grouping", parts.alias("_parts"),
                            F.explode(F.array(*[F.lit(p) for p in products])).alias("product"))
    held = (live_subscriptions(subscriptions, rules)
            .select(F.col("company").alias("companyid"), text.plain(F.col("internalname")).alias("product"))
            .where(F.col("product").isin(products)).distinct().withColumn("_held", F.lit(True)))
    in_plan = F.coalesce(F.array_contains("_parts", F.col("product")), F.lit(False))
    finding = (F.when(in_plan & F.col("_held").isNull(), "not_subscribed")
               .when(~in_plan & F.col("_held"), "not_planned"))
    return (planned.join(held, ["companyid", "product"], "left").withColumn("finding", finding)
            .where(F.col("finding").isNotNull())
            .select("companyid", "product", "staff_grouping", "finding"))
