"""Mix sources to target weights, with a limit on repetition.

Each source is due a share of the mix by its weight. A source that would
have to repeat its documents more than ``max_epochs`` times is held at that
limit, and what it leaves is shared among the others by weight, until no
source is above its limit. The common level of the others follows directly
from the sources in the order in which they reach their limits.

A source's target is met by whole repetitions of all its documents and one
partial repetition: documents are ordered by a seeded hash and taken as long
as they fit. What is still open is filled in the same way from the documents
that are small enough, until none is, and then by half of the smallest one left
at most. Finding where to stop needs only the sizes of 4096 hash ranges for each
source and the order inside one of them, so a source with a third of all rows is
never sorted. Everything is built-in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.llm.stage import stored

#: Weights of the sources in order of name, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix as a multiple of the size of all documents.
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line ends; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    The two windows run over this small table, which has no more rows than
    there are sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weight = F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    limits = (sources.withColumn("weight", weight)
              .withColumn("limit", max_epochs * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    held = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The level rises while sources are rightly held at their limits and falls after.
    return (limits.withColumn("_total", share * F.sum("source_size").over(everything))
            .withColumn("_level", (F.col("_total") - held) / open_weight)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least("limit", F.col("_level") * F.col("weight")).alias("target")))


def _measured(docs: DataFrame, seed: int, doc_id: str, source: str, text: str, kept: Column) -> DataFrame:
    order = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    return docs.select(kept.alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.shiftrightunsigned(order, 52).alias("_range"), order.alias("_order"))


def _plan(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """One row per source: its target and which of its documents the mix takes how often."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("_whole", whole)
                  .withColumn("_left", F.col("target") - F.col("_whole") * F.col("source_size"))
                  .withColumn("_fills", F.expr(f"cast(array() as array<{_FILL}>)")), "mixing_plan")
    while True:
        plan = stored(_fill(sized, plan), "mixing_plan")
        if not plan.agg(F.bool_or("_more")).first()[0]:
            break
        plan = plan.drop("_more")

    # Nothing fits any more; a document of less than twice the rest still brings the source closer.
    over = F.col("size") - F.col("_left")
    last = (_with(sized, plan).where(~_taken() & (over < F.col("_left")))
            .groupBy("source").agg(F.min(F.struct(over.alias("over"), _place().alias("place"))).alias("_last"))
            .select("source", F.col("_last.place").alias("_last")))
    return stored(_with(plan, last), "mixing_plan")


def _fill(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Take documents that fit into what each source has left, in order of their hash."""
    fitting = _with(sized, plan).where(~_taken() & (F.col("size") > 0) & (F.col("size") <= F.col("_left")))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # The hash range in which the words run out.
    ends = stored(fitting.groupBy("source", "_range", "_left").agg(F.sum("size").alias("_sum"))
                  .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
                  .where(F.col("_start") < F.col("_left"))
                  .groupBy("source").agg(F.max(F.struct("_range", "_start")).alias("_end")), "mixing_ends")
    in_order = Window.partitionBy("source").orderBy(_place()).rangeBetween(Window.unboundedPreceding, 0)
    until = (_with(fitting, ends).where(F.col("_range") == F.col("_end._range"))
             .withColumn("_sum", F.sum("size").over(in_order))
             .where(F.col("_sum") <= F.col("_left") - F.col("_end._start"))
             .groupBy("source").agg(F.max("_sum").alias("_sum"), F.max(_place()).alias("_until")))
    filled = F.struct(F.col("_left").alias("size"), F.col("_end._range").alias("range"), F.col("_until").alias("until"))
    more = F.col("_end").isNotNull()
    taken = F.coalesce("_end._start", F.lit(0)) + F.coalesce("_sum", F.lit(0))
    return _with(_with(plan, ends), until).select(
        "source", "source_size", "target", "_whole", (F.col("_left") - taken).alias("_left"),
        F.when(more, F.array_append("_fills", filled.cast(_FILL))).otherwise(F.col("_fills")).alias("_fills"),
        (more & (taken > 0)).alias("_more"))


#: Documents up to a size that stand before a place are taken.
_FILL = "struct<size: double, range: bigint, until: struct<_order: bigint, size: bigint>>"


def _place() -> Column:
    """Where a document stands in its source's order."""
    return F.struct("_order", "size")


def _taken() -> Column:
    """Whether the partial repetition has a document."""
    def within(fill: Column) -> Column:
        last = (F.col("_range") == fill["range"]) & F.coalesce(_place() <= fill["until"], F.lit(False))
        return (F.col("size") <= fill["size"]) & ((F.col("_range") < fill["range"]) | last)

    return F.exists("_fills", within)


def _times() -> Column:
    last = F.coalesce(_place() == F.col("_last"), F.lit(False))
    return (F.col("_whole") + (_taken() | last).cast("int")).cast("int")


def mix_sizes(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
              max_epochs: float = MAX_EPOCHS, seed: int = 17, doc_id: str = "doc_id",
              source: str = "source", text: str = "text") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: doc_id, size (words), source_size,
    target (words due from its source), taken (words the mix takes from the
    document) and times (repetitions). The same documents and seed give the
    same mix. Documents without a source form a source of their own, last in
    order; documents without words have size 0 and are taken with the others.
    Rows that are equal in id and text are taken together.
    """
    sized = stored(_measured(docs, seed, doc_id, source, text, F.col(doc_id)), "mixing_sizes")
    return (_with(sized, _plan(sized, weights, share, max_epochs)).withColumn("times", _times())
            .select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("times")).alias("taken"), "times"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 17, doc_id: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sizes`` says, with its own columns."""
    sized = stored(_measured(docs, seed, doc_id, source, text, F.lit(None).cast("int")), "mixing_sizes")
    rows = _measured(docs, seed, doc_id, source, text, F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return (_with(rows, _plan(sized, weights, share, max_epochs)).withColumn("times", _times())
            .where(F.col("times") > 0)
            .select("doc", F.explode(F.sequence(F.lit(1), "times")).alias("_time")).select("doc.*"))


def _with(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Rows with what a table of one row per source says of theirs; NULL is a source too."""
    other = by_source.withColumnRenamed("source", "_key")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_key")), "left").drop("_key")
