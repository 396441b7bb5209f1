"""Exact de-duplication of documents that survives texts copied millions of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.groups import join_spread
from contrail.workspace import checkpoint_root

# Groups of tasks whose copies of one text are merged before all meet.
SALTS = 32

DUPLICATE_TEXTS_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM d JOIN g USING (text_sha256)
"""


def normalised(text: Column) -> Column:
    """A text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _repeated_texts(docs: DataFrame) -> DataFrame:
    """keep_id and group_size of every text that occurs twice or more, by its digest.

    Grouping by the digest and the text itself compares whole contents each time:
    within a task (Spark's partial aggregation), among the tasks of a salt, and
    among the salts.  However often a text occurs, a task receives one row of it
    per task at most, and the last step one per salt.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("content"),
                       (F.spark_partition_id() % SALTS).alias("salt"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    salted = rows.groupBy("text_sha256", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (salted.groupBy("text_sha256", "content")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .where("group_size > 1").drop("content"))


def duplicate_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they agree after ``normalised``; of equal texts the row
    with the smallest doc_id stays (keep_id).  NULL and empty texts are one group.
    Rows without an id come last, so keep_id is NULL only if no row of the text has
    one.  Rows that repeat an id and its text all count in group_size, and one of
    them stays at most.  An empty table gives an empty result; other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
                       F.monotonically_increasing_id().alias("row_id")).checkpoint()
    found = join_spread(rows, _repeated_texts(docs), "text_sha256", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    kept = F.col("doc_id").eqNullSafe(keep)
    again = (rows.groupBy("text_sha256", "doc_id").agg(F.min("row_id").alias("first_row"), F.count("*").alias("times"))
             .where("times > 1").checkpoint())
    if not again.isEmpty():  # some rows repeat both id and text: the first of them stays
        firsts = again.select(F.col("text_sha256").alias("digest"), F.col("doc_id").alias("id"), "first_row")
        found = found.join(firsts, (F.col("text_sha256") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
        kept = kept & (F.coalesce("first_row", "row_id") == F.col("row_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        kept.alias("kept"), "text_sha256")


def keep_one_of_each(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``copies(doc_id, text_sha256, kept)`` marks, in the same columns.

    A row is known by its id (NULL included) and its text, so rows that share only an id are
    safe.  Where several rows agree in both and one of them is kept, one stays.
    """
    copies = (copies.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
              .select(F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_digest"), "kept", "times")
              .checkpoint())
    digest = F.sha2(normalised(docs["text"]), 256)
    same = docs["doc_id"].eqNullSafe(F.col("copy_id")) & (digest == F.col("copy_digest"))
    # Most documents have no copy, so only those to drop are looked up.
    single = docs.join(copies.where("NOT kept OR times > 1"), same, "left_anti")
    twice = copies.where("kept AND times > 1")
    if twice.isEmpty():  # no row repeats both id and text
        return single
    repeated = docs.join(twice, same, "left_semi")
    extra = "digest"
    while extra in docs.columns:
        extra += "_"
    once = repeated.withColumn(extra, F.sha2(normalised(repeated["text"]), 256)).dropDuplicates(["doc_id", extra])
    return single.unionAll(once.drop(extra))


def drop_duplicate_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, in the same columns: one per text, as in ``duplicate_texts``.

    NULL and empty texts count as one text, rows without an id give way to those
    with one, and an empty table stays empty.
    """
    return keep_one_of_each(docs, duplicate_texts(docs).where("group_size > 1"))
