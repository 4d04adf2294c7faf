"""Parameters and rule values of the triage pipeline.

The string values below are the spellings found in the warehouse export,
typos included; they are compared exactly unless a rule says otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rules:
    """Everything a run of the pipeline depends on, besides the data."""

    as_of: dt.date = dt.date(2026, 4, 30)
    entity: str = "HOUSE_SG"
    groups: tuple[str, ...] = ("ampoc 1", "ampoc 2", "ampoc 3", "ampoc 4", "ampoc 5")
    k: int = 10
    # Filing deadline: months after the year end, and the extension on top.
    deadline_months: int = 6
    extension_months: int = 2
    # Activity window: months before as_of.
    recent_months: int = 2
    # 'matched': only rows holding an eligible extension take it.
    # 'all': every dated row with a readable year end takes it.
    extension: str = "matched"
    # Fill value for missing text ('0' in the as-written settings).
    string_fill: str = ""

    # Subscription tier -> billing plan.
    tier_yearly: tuple[str, ...] = ("accounting-annual-filling",)
    tier_monthly: tuple[str, ...] = ("accounting-payroll", "accounting-premium")
    tier_both: tuple[str, ...] = (
        "accounting-annual-filling,accounting-payroll",
        "accounting-payroll,accounting-annual-filling",
    )
    # Plan -> precedence in the ranking (smaller first); others rank last.
    plan_ranks: tuple[tuple[str, int], ...] = (
        ("Monthly", 0),
        ("Both Monthly and Yearly", 0),
        ("Yearly", 1),
    )
    plan_rank_other: int = 2

    # Accounting software values.
    ledger: str = "housebooks"
    ledger_label: str = "Housebooks"
    xero_values: tuple[str, ...] = ("xero", "xero (house)")
    xero_client: str = "xero (client)"
    no_software: str = "no software matched"

    # Lifecycle statuses of companies not yet incorporated or transferred in.
    pending_statuses: tuple[str, ...] = (
        "processing_incorp_transfer",
        "live_post_incorporation",
        "paid_and_awaiting_company_detail",
        "draft",
        "processing_by_house",
        "processing_by_companies_house",
        "referred_to_acra",
        "paid_and_incomplete",
    )
    # Lower-cased statuses of companies striking off or churning.
    leaving_statuses: tuple[str, ...] = (
        "striking_off_requested",
        "strikng_off",
        "churn_requested",
        "churn_process",
    )

    # Eligible filing-extension subscriptions.
    extension_type: str = "corporate_secretary"
    extension_product: str = "extension_of_time_agm"
    dead_original_statuses: tuple[str, ...] = ("discontinued", "inactive")
    dead_company_statuses: tuple[str, ...] = ("churn", "archived", "striked_off")

    def with_(self, **changes) -> "Rules":
        """A copy with some fields changed."""
        return replace(self, **changes)


DEFAULT_RULES = Rules()

# Output labels, spelled as the reports expect them.
LABELS = {
    "recent_incorp": "Recently Incorporated (3 Months ago)",
    "pending": "Not Incorp / Pending Transfer",
    "adhoc_dormant": "Adhoc (One Time) + Dormant",
    "leaving": "SO + Churned",
    "inscope": "Inscope",
    "active": "Active",
    "not_active": "Not Active",
    "up_to_date": "Active and up to date",
    "not_up_to_date": "Active not up to date",
    "no_software": "No Accounting Software",
    "no_bank_txn": "With Accounting Software but no BT",
    "stale_bank_txn": "Bank Transactin is Past 2 Months",
}
