"""Exact de-duplication: equal texts grouped by a 128-bit content hash, with their bytes compared.

All steps are DataFrame expressions.  Only the hash, the length and the id of a
row are shuffled to find groups; the texts themselves move once, combined
before the shuffle, to prove that no group mixes two contents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"

#: DuckDB statement for the same result.
EXACT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
    FROM documents
), best AS (
    SELECT content, count(*) AS group_size, first(doc_id ORDER BY chars DESC, doc_id) AS keep_id
    FROM t GROUP BY content
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM t JOIN best USING (content)
"""


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row of ``docs`` the row that stays of all with an equal text.

    Texts are equal if they are identical without white space (space, tab to
    carriage return); null counts as empty.  The row with the most characters in
    its original text stays, then the one with the smallest ``doc_id``; a null
    ``doc_id`` comes last.  Rows that repeat a ``doc_id`` within a group share
    its decision.  Returns ``doc_id, keep_id, group_size, kept, text_sha256``
    and ``text_key``, a 64-bit hash of the original text; other columns of
    ``docs`` are not read.

    ``digest`` maps a text to its 128-bit hash.  Contents that collide under it
    are told apart by the texts themselves.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, "")
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    chars = F.coalesce(F.length("text"), F.lit(0))
    texts = docs.select("doc_id", chars.alias("chars"), text_key.alias("text_key"), content.alias("content"))
    texts = texts.withColumn("hash", digest("content"))
    rows = save(texts.select("doc_id", "chars", "hash", "text_key", F.sha2("content", 256).alias("text_sha256")), "text-hashes")
    rows = rows.withColumn("variant", F.lit(0))

    contents = texts.groupBy("hash", "content").agg(F.count("*").alias("n"))
    mixed = save(contents.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), "collisions")
    if not mixed.isEmpty():
        in_hash = contents.join(mixed, "hash", "left_semi").select("hash", "content")
        lower = in_hash.select("hash", F.col("content").alias("smaller"))
        numbered = in_hash.join(lower, "hash").groupBy("hash", "content").agg(
            F.count_if(F.col("smaller") < F.col("content")).cast("int").alias("variant")
        )
        clear = rows.join(mixed, "hash", "left_anti")
        told = texts.join(numbered, ["hash", "content"]).select(
            "doc_id", "chars", "hash", "text_key", F.sha2("content", 256).alias("text_sha256"), "variant"
        )
        rows = clear.select(told.columns).unionByName(told)

    rank = F.struct("chars", (-F.col("doc_id")).alias("after"))
    best = rows.groupBy("hash", "variant").agg(F.count("*").alias("group_size"), F.max(rank).alias("best"))
    best = best.withColumn("keep_id", -F.col("best.after"))
    return rows.join(best, ["hash", "variant"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "text_key"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of equal texts, with all its columns.

    It is the one that ``exact_copies`` keeps.  If several rows of a group share
    that ``doc_id``, or have none, the one with the longest text stays, then the
    one whose columns sort first.
    """
    found = exact_copies(docs)
    dropped = found.filter("NOT kept").select("doc_id", "text_key").distinct()
    kept = found.filter("kept").groupBy("text_sha256", "doc_id", "text_key").agg(F.count("*").alias("n"))
    several = kept.groupBy("text_sha256").agg(F.sum("n").alias("n")).filter("n > 1")
    repeated = save(kept.join(several, "text_sha256", "left_semi").drop("n"), "repeated-rows")

    def same(keys: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == keys["text_key"])

    clear = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return clear
    clear = clear.join(repeated, same(repeated), "left_anti")
    row = F.struct((-F.coalesce(F.length(docs["text"]), F.lit(0))).alias("order"), F.struct(*(docs[c] for c in docs.columns)).alias("own"))
    one = docs.join(repeated, same(repeated)).groupBy(repeated["text_sha256"]).agg(F.min(row).alias("row"))
    return clear.unionByName(one.select("row.own.*"))


def exact_copies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return exact_copies(read_table(spark, sf_dir, "documents"))
