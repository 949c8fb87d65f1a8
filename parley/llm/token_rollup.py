"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change inserts a document's count, deletes it, or revises it from an old to a new
one. Each batch is reduced to signed sums and appended as a few rows; totals are the
sum over batches, so no document is counted again. A batch has a name: committing
it again, after a crash or by mistake, replaces what it said before, even if it is now
empty. An attempt is numbered and recorded once its sums are stored, and totals read only
the last recorded attempt of each batch.

Counts of null texts are 0. Null sources and languages are groups of their own;
repeated change rows count as often as they are given.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from parley.sources.pages import file_status

#: How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
ATTEMPT = "batch string, number long, attempt string"
SUMS = "attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The tokens of a text under a vocabulary file of ranks, which the driver reads and sends to the executors."""
    with open(vocabulary, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(LongType())
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.value.splitlines())}
        encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in texts:
            yield batch.map(lambda text: len(encoding.encode_ordinary(text)) if text else 0).astype("int64")

    return count(text)


def commit_changes(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch to the rollup in ``folder``.

    ``changes`` has source, lang, tokenizer, and the counts ``old_tokens`` and
    ``new_tokens``: without the old one it is an insert, without the new one a delete.
    """
    present = lambda column: F.col(column).isNotNull().cast("long")
    tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    sums = changes.groupBy(*KEYS).agg(
        F.sum(present("new_tokens") - present("old_tokens")).alias("documents"), F.sum(tokens).cast("long").alias("tokens")
    )
    attempts = _attempts(changes.sparkSession, folder)
    number = (attempts.where(F.col("batch") == batch).agg(F.max("number")).first()[0] or 0) + 1
    attempt = uuid.uuid4().hex
    sums.select(F.lit(attempt).alias("attempt"), *sums.columns).write.mode("append").parquet(f"{folder}/sums")
    recorded = changes.sparkSession.createDataFrame([(batch, number, attempt)], ATTEMPT)
    recorded.write.mode("append").parquet(f"{folder}/attempts")


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    known = file_status(spark, f"{folder}/attempts")
    return spark.read.schema(ATTEMPT).parquet(f"{folder}/attempts") if known else spark.createDataFrame([], ATTEMPT)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version over all batches."""
    last = _attempts(spark, folder).groupBy("batch").agg(F.max(F.struct("number", "attempt")).alias("last")).select("last.attempt")
    return spark.read.schema(SUMS).parquet(f"{folder}/sums").join(last, "attempt").groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def counted(changes: DataFrame, vocabulary: str) -> DataFrame:
    """Changes of documents as changes of their token counts, for ``commit_changes``.

    ``changes`` has two versions of each changed document, ``old`` and ``new``, as structs of source,
    lang and text; a null struct means that there is no such version. The old version's count is
    taken from its own source and language, so a document may move. The tokenizer's version
    is the vocabulary file's name.
    """
    version = os.path.basename(vocabulary).split(".")[0]
    side = lambda name: F.struct(F.col(name).alias("document"), F.lit(name == "new").alias("added"))
    documents = changes.select(F.inline(F.array(side("old"), side("new")))).where(F.col("document").isNotNull())
    tokens = documents.select("document.*", "added").withColumn("tokens", token_count(changes.sparkSession, F.col("text"), vocabulary))
    return tokens.select(
        "source",
        "lang",
        F.lit(version).alias("tokenizer"),
        F.when(~F.col("added"), F.col("tokens")).alias("old_tokens"),
        F.when(F.col("added"), F.col("tokens")).alias("new_tokens"),
    )
