"""The likeliest company for each misspelt name in the model's replies.

Names are compared only where they agree on two stretches. A company's name is
cut into four equal ones; up to two changes leave at least two of them as they
are, and move them by no more places than there are changes. So each name is
stored under its six pairs of stretches, and a misspelt one looks up what it has
at each place where such a pair can lie. Endings that most names share, such as
a legal form, are never enough for a match.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.functions import text
from filing_triage.operators import extract
from filing_triage.rules import DEFAULT_RULES, Rules
from filing_triage.session import ship_package

MAX_DISTANCE = 2


def _stretch(name: Column, length: Column, i: Column, parts: int, moved: Column) -> Column:
    """Stretch ``i`` of a name of ``length`` characters, read ``moved`` places later."""
    begin, end = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
    inside = (begin + moved >= 0) & (end + moved <= F.char_length(name))
    return F.when(inside, name.substr((begin + moved + 1).cast("int"), (end - begin).cast("int")))


def _keys(name: Column, probes: list[tuple[int, ...]], parts: int) -> Column:
    """The name's pairs of stretches; a probe is (i, j, move of i, move of j, change of length)."""
    fields = ["i", "j", "x", "y", "longer"]
    table = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, p)]) for p in probes])

    def key(p: Column) -> Column:
        length = F.char_length(name) - p["longer"]
        return F.struct(length.alias("length"), p["i"].alias("i"), p["j"].alias("j"),
                        _stretch(name, length, p["i"], parts, p["x"]).alias("first"),
                        _stretch(name, length, p["j"], parts, p["y"]).alias("second"))

    return F.transform(table, key)


def close_names(names: DataFrame, known: DataFrame, by: list[str], max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(*by, name, known, distance): all pairs of names at most ``max_distance`` changes apart.

    Both tables have the columns ``by``, in which a pair agrees, and distinct
    names in ``name``. A change inserts, deletes or replaces one character.
    """
    parts = max_distance + 2
    pairs = list(combinations(range(parts), 2))
    moves = [(x, x + y, x + y + z) for x, y, z in product(range(-max_distance, max_distance + 1), repeat=3)
             if abs(x) + abs(y) + abs(z) <= max_distance]
    stored = known.select(*by, F.col("name").alias("known"),
                          F.explode(_keys(F.col("name"), [(*p, 0, 0, 0) for p in pairs], parts)).alias("_key"))
    asked = names.select(*by, "name", F.explode(_keys(
        F.col("name"), [(*p, *m) for p in pairs for m in moves], parts)).alias("_key"))
    asked = asked.where("_key.length >= 0 and _key.first is not null and _key.second is not null")
    distance = F.levenshtein("name", "known", max_distance)
    # Both sides hold many rows for each name, more than their estimated sizes tell, so neither is broadcast.
    # Keys are joined by their hashes; the distance decides.
    hashed = F.xxhash64("_key").alias("_key")
    return (asked.select(*by, "name", hashed).join(stored.select(*by, "known", hashed).hint("merge"), [*by, "_key"])
            .where(distance >= 0).select(*by, "name", "known").distinct()
            .withColumn("distance", distance.cast("bigint")))


def near_name_matches(parsed: DataFrame, matched: DataFrame, snapshots: DataFrame,
                      rules: Rules = DEFAULT_RULES, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each reply item that matches no company by name, the nearest company of its team and day.

    ``matched`` holds the exact matches of the ``parsed`` items. With several
    companies at the smallest distance only their number is given.
    """
    ship_package(parsed.sparkSession)
    by = ["day", "staff_grouping"]
    replies = parsed.select("reply_id", F.col("run_date").alias("day"), "staff_grouping").distinct()
    items = (matched.where("matches = 0").select("reply_id", "item_no", "company_name").join(replies, "reply_id")
             .withColumn("name", text.name_key("company_name")))
    companies = (snapshots.join(items.select("day").distinct(), "day", "left_semi").where(extract.team_and_entity(rules))
                 .where("companyname is not null").select(*by, "companyid", "companyname").distinct())
    # A team's names hardly change from day to day, so they are compared once for all days.
    spelled = (companies.select("staff_grouping", "companyname").distinct()
               .withColumn("known", text.name_key("companyname")))
    pairs = close_names(items.select("staff_grouping", "name").distinct(),
                        spelled.select("staff_grouping", F.col("known").alias("name")).distinct(),
                        ["staff_grouping"], max_distance)
    near = (items.select(*by, "name").distinct()
            .join(pairs.join(spelled, ["staff_grouping", "known"]), ["staff_grouping", "name"])
            .select(*by, "name", "companyname", "distance"))
    nearest = (near.join(companies.hint("merge"), [*by, "companyname"]).groupBy(*by, "name", "distance")
               .agg(F.countDistinct("companyid").alias("candidates"), F.min("companyid").alias("_only"))
               .groupBy(*by, "name").agg(F.min(F.struct("distance", "candidates", "_only")).alias("_best")))
    return items.join(nearest, [*by, "name"], "left").select(
        "reply_id", "item_no", "company_name", "_best.distance",
        F.coalesce("_best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_best.candidates") == 1, F.col("_best._only")).alias("company_id"))
