"""Model requests that name no client: tokens instead of companies, and the way back.

A token is a keyed digest of the company's id, so it stays the same on every
line and day under one secret and can't be worked out without it. The digest
runs in Python batches, where the secret travels with the function and shows
in no query plan or event log.
"""

from __future__ import annotations

import hmac
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from filing_triage.session import ship_package

TOKEN = "C[0-9a-f]{32}"
#: Worklist columns that identify a client or a member of staff, besides the name.
IDENTIFYING = ["company_id", "uen", "accountant"]


def with_token(rows: DataFrame, secret: str) -> DataFrame:
    """Rows with the ``token`` of their ``company_id``."""
    ship_package(rows.sparkSession)
    key = secret.encode()

    @pandas_udf(StringType())
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: "C" + hmac.new(key, i.encode(), "sha256").hexdigest()[:32], na_action="ignore")

    return rows.withColumn("token", token("company_id"))


def masked(rows: DataFrame) -> DataFrame:
    """Worklist rows with the token as company name and the identifying columns empty."""
    hidden = {"company_name": F.col("token")} | {c: F.lit("") for c in IDENTIFYING}
    return rows.select(*[hidden.get(c, F.col(c)).alias(c) for c in rows.columns if c != "token"])


def token_key(rows: DataFrame) -> DataFrame:
    """One row per company: its id, token and name (its id where it has no name)."""
    return (rows.groupBy("company_id", "token").agg(F.max("company_name").alias("_name"))
            .select("company_id", "token",
                    F.coalesce(F.nullif("_name", F.lit("")), "company_id").alias("company_name")))


def unmasked(items: DataFrame, key: DataFrame,
             columns: Sequence[str] = ("company_name", "priority_reason")) -> DataFrame:
    """Parsed reply items with the tokens in their texts turned back into company names.

    Tokens that the key doesn't hold stay as they are.
    """
    out = items
    for column in columns:
        texts = items.select(F.col(column).alias("_text")).where(F.col("_text").rlike(TOKEN)).distinct()
        found = texts.select("_text", F.explode(F.array_distinct(
            F.regexp_extract_all("_text", F.lit(TOKEN), F.lit(0)))).alias("token"))
        named = (found.join(key.select("token", "company_name"), "token")
                 .groupBy("_text").agg(F.collect_list(F.struct("token", "company_name")).alias("_names"))
                 .select("_text", F.aggregate("_names", F.col("_text"), lambda text, name: F.replace(
                     text, name["token"], name["company_name"])).alias("_named")))
        out = (out.join(named, F.col(column) == F.col("_text"), "left")
               .withColumn(column, F.coalesce("_named", column)).drop("_text", "_named"))
    return out
