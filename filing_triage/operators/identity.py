"""Company identity clusters: records that look like the same legal entity.

Companies are linked through shared keys: a non-NULL registration number
or an identical normalised name. A key held by more than ``max_holders``
companies is a placeholder and links nothing. No pairs are made: each
company is linked with the smallest company that holds the same key.
Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import text
from filing_triage.operators.components import connected_components
from filing_triage.session import ship_package


def identity_keys(snapshots: DataFrame, max_holders: int = 20) -> DataFrame:
    """(key, companyid) links of keys held by at most ``max_holders`` companies."""
    ship_package(snapshots.sparkSession)
    by_uen = (snapshots.where(F.col("uen").isNotNull())
              .select(F.concat(F.lit("uen:"), F.col("uen")).alias("key"), "companyid"))
    names = (snapshots.where(F.col("companyname").isNotNull())
             .select("companyid", "companyname").distinct()
             .select(F.concat(F.lit("name:"), text.name_key(F.col("companyname"))).alias("key"),
                     "companyid"))
    links = by_uen.unionByName(names).distinct()
    holders = links.groupBy("key").agg(F.count(F.lit(1)).alias("_holders"))
    return (links.join(holders.where(F.col("_holders") <= max_holders), "key", "left_semi"))


def identity_links(snapshots: DataFrame, max_holders: int = 20) -> DataFrame:
    """(companyid, other): each company with the smallest one that shares a key with it."""
    keys = identity_keys(snapshots, max_holders)
    smallest = keys.groupBy("key").agg(F.min("companyid").alias("other"))
    return keys.join(smallest, "key").select("companyid", "other")


def identity_clusters(snapshots: DataFrame, max_holders: int = 20) -> DataFrame:
    """One row per company: its cluster's smallest company id and the cluster's size."""
    groups = connected_components(identity_links(snapshots, max_holders))
    labels = (snapshots.select(F.col("companyid").alias("node")).distinct()
              .join(groups, "node", "left")
              .select(F.col("node").alias("companyid"), F.coalesce("component", "node").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("companyid", "cluster_id", "cluster_size")
