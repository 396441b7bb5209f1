"""Token counts of whole documents by byte-pair merging."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bytepair import merge_counts, pieces

MAX_TOKENS = 1024


def count_tokens(docs: DataFrame, vocabulary: str, *, limit: int = MAX_TOKENS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, n_bytes, n_tokens and over_limit.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` JSON file that every
    worker can read.  Counts equal that library's, without added begin or end
    tokens; a special token's string in a text counts as one token.  A NULL text
    counts as empty (0 tokens).  Repeated rows give repeated results, an empty
    table an empty one; other columns of ``docs`` are ignored.  No shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, tokens = pieces(vocabulary), merge_counts(vocabulary)
        for batch in batches:
            totals = []
            for text in batch.column(1):
                parts, special = cut.sections(text.as_py())
                totals.append(len(special) + sum(sum(map(tokens.__getitem__, cut.split(p))) for p in parts))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
