"""Mixing text sources to target weights with hash thresholds.

Each document gets a fixed hash.  A source's share is filled by whole copies of
all its documents plus those whose hash lies below a threshold.  The threshold
comes from histograms of words by source and hash range, refined only where the
budget ends, so no documents are sorted and a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Bits of the hash that each histogram resolves.
LEVEL_BITS = 12

#: DuckDB statement for each document's words and those of its source.
SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""


def source_targets(sizes: DataFrame, weights: Sequence[float], repeat_limit: int) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` for rows ``source``, ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes by weight.  A target stops at ``repeat_limit``
    times the source's size; the excess is shared again by weight.  Sources
    reach that limit in the order of limit over weight, so one running sum over
    the sources (one row each) finds all that do.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    shares = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    shares = shares.withColumn("limit", (repeat_limit * F.col("source_size")).cast("double"))
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(W.currentRow, W.unboundedFollowing))
    unit = left / weight_left
    # The first source that stays below its limit fixes the unit for all that follow.
    below = F.when(unit * F.col("weight") < F.col("limit"), unit)
    whole = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    shares = shares.withColumn("below", below).withColumn("unit", F.first("below", ignorenulls=True).over(whole))
    return shares.select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("unit") * F.col("weight"), "limit")).alias("target")
    )


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per ``source`` the hash ``position`` where its ``budget`` ends, and whether that document is taken.

    ``rows`` has ``source``, ``size`` and ``position`` (63 bits).  Each pass adds
    the sizes by source and hash range and keeps the range in which the budget
    ends; the next pass looks only inside it, until it holds one position.  A
    budget that covers the whole source, or a source without words, has no row.
    """
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("range"))
    shift = 63
    while True:
        found = found.select(F.col("source").alias("s"), "budget", "range")
        inside = rows.join(found, rows["source"].eqNullSafe(F.col("s"))).filter(
            (F.shiftright("position", shift) == F.col("range")) if shift < 63 else F.lit(True)
        )
        shift = max(shift - LEVEL_BITS, 0)
        ranges = inside.groupBy("source", "budget", F.shiftright("position", shift).alias("range")).agg(
            F.sum("size").alias("size"), F.min("position").alias("position"), F.max("position").alias("last")
        )
        before = F.sum("size").over(W.partitionBy("source").orderBy("range")) - F.col("size")
        found = (
            ranges.withColumn("budget", F.col("budget") - before)
            .filter("budget >= 0 AND budget < size")
            .withColumn("taken", 2 * F.col("budget") >= F.col("size"))
        )
        found = save(found, "mix-range")
        if found.filter("position < last").isEmpty():
            return found.select("source", "position", "taken")


def position() -> Column:
    """A document's fixed place between 0 and 2**63, by its ``doc_id``."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 1)


def mix_plan(docs: DataFrame, weights: Sequence[float], repeat_limit: int) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and per source how often its documents are taken.

    The plan has a row per source: ``named`` (the source), ``source_size``,
    ``target``, ``whole`` (copies of every document) and ``end``, ``with_end``
    (documents up to this position get one more).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = save(docs.select("doc_id", "source", size.alias("size"), position().alias("position")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = save(source_targets(sizes, weights, repeat_limit).withColumn("whole", whole.cast("int")), "mix-plan")
    budget = F.col("target") - F.col("whole") * F.col("source_size")
    ends = thresholds(rows, plan.select("source", budget.alias("budget")))
    ends = ends.select(F.col("source").alias("named"), F.col("position").alias("end"), F.col("taken").alias("with_end"))
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    return rows, save(plan.withColumnRenamed("source", "named"), "mix-plan")


def copies(place: Column, plan: DataFrame) -> Column:
    """How often the document at ``place`` is taken under its source's row of ``plan``."""
    one_more = (place < plan["end"]) | ((place == plan["end"]) & plan["with_end"])
    return plan["whole"] + F.coalesce(one_more, F.lit(False)).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeat_limit: int = 3) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``doc_id, size, source_size, target, taken, copies`` for every row:
    its words (null text: 0), those of its source, the source's target, the
    words taken and how many times the document is taken, ``repeat_limit`` at
    most.  The words taken from a source differ from its target by at most half
    of the document at which the budget ends.  A null source is a source of its
    own; rows that repeat a ``doc_id`` within a source are taken alike.  Other
    columns of ``docs`` are not read.
    """
    rows, plan = mix_plan(docs, weights, repeat_limit)
    taken = copies(rows["position"], plan)
    return rows.join(plan, rows["source"].eqNullSafe(plan["named"])).select(
        "doc_id", "size", "source_size", "target", (taken * F.col("size")).alias("taken"), taken.alias("copies")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeat_limit: int = 3) -> DataFrame:
    """The documents of the mix with all their columns, each as often as ``mix_sources`` takes it."""
    _, plan = mix_plan(docs, weights, repeat_limit)
    unused = "_" * (1 + max(map(len, docs.columns)))  # longer than any name of the documents
    repeats = F.explode(F.array_repeat(F.lit(1), copies(position(), plan))).alias(unused)
    taken = docs.join(plan, docs["source"].eqNullSafe(plan["named"]))
    return taken.select(*[docs[c] for c in docs.columns], repeats).select(*docs.columns)


def mix_sources_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, sources weighted 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
