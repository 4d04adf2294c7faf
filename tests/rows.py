"""Small hand-made input rows for edge-case tests.

Company ids, names and values here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from filing_triage.sources import schemas

AS_OF = dt.date(2026, 4, 30)


def snapshot(**values) -> dict:
    row = {f.name: None for f in schemas.SNAPSHOTS.fields}
    row.update({"day": AS_OF, "companyid": "C1", "entity_code": "HOUSE_SG",
                "staff_grouping": "ampoc 1", "loaded_at": dt.datetime(2026, 5, 1, 3)})
    row.update(values)
    return row


def frame(spark, rows, schema):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def snapshots(spark, rows):
    return frame(spark, rows, schemas.SNAPSHOTS)


def subscription(**values) -> dict:
    row = {"subscription_id": 1, "company": "C1", "type": "corporate_secretary",
           "internalname": "extension_of_time_agm", "original_status": "active",
           "company_status": "live", "created_at": dt.datetime(2025, 1, 1)}
    row.update(values)
    return row


def subscriptions(spark, rows):
    return frame(spark, rows, schemas.SUBSCRIPTIONS)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
