"""Filing triage on Spark.

Tells each team of an accounting firm which client companies need attention
first. Daily client snapshots are joined with client attributes and
subscriptions, classified by plan, lifecycle and bookkeeping activity,
cleaned, given filing deadlines with their extensions, and ranked into an
explained top-k list per team. An optional stage renders per-team prompts
for a caller-supplied chat model and parses its replies.

Every operator takes and returns DataFrames and builds one lazy plan;
nothing runs until the caller writes or collects.
"""

from filing_triage.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
