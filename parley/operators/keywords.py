"""The words that set each channel apart from the workspace as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.plans.landed_sql import with_landed

# Mentions, links and other marked-up parts of a text.
MARKUP = r"<[^>]*>"
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def channel_keywords(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each channel that are used there most beyond what the workspace would lead one to expect.

    Words are counted per channel first, so the rest works on one row per channel and
    word. Every task keeps its ``k`` best words of a channel before they are shuffled, so no
    task sorts a channel's whole vocabulary.
    """
    words = F.regexp_extract_all(F.regexp_replace("text", MARKUP, " "), F.lit(WORD), 0)
    used = messages.where(F.col("text").isNotNull()).select("channel_id", F.explode(words).alias("word"))
    counts = used.groupBy("channel_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("uses"))
    of_channel = counts.groupBy("channel_id").agg(F.sum("uses").alias("channel_uses"))
    overall = counts.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    total = counts.agg(F.sum("uses").alias("n")).scalar()
    expected = F.col("word_uses") / total
    score = F.round(F.col("uses") * F.ln(F.col("uses") / F.col("channel_uses") / expected), 6)
    scored = counts.join(overall, "word").join(of_channel, "channel_id").withColumn("score", score).where("score > 0")
    best = Window.partitionBy("channel_id").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("channel_id", "rank", "word", "uses", "score")


# Reference SQL (DuckDB) with the ten best words of each channel.
CHANNEL_KEYWORDS_SQL = with_landed(r"""
, w AS (SELECT channel_id, lower(unnest(regexp_extract_all(regexp_replace(text, '<[^>]*>', ' ', 'g'), '[\p{L}\p{M}\p{Nd}]+'))) AS word
        FROM msg WHERE text IS NOT NULL),
c AS (SELECT channel_id, word, count(*) AS uses FROM w GROUP BY ALL),
s AS (SELECT *, round(uses * ln((uses / sum(uses) OVER (PARTITION BY channel_id))
                                / (sum(uses) OVER (PARTITION BY word) / sum(uses) OVER ())), 6) AS score FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, word) AS rank FROM s WHERE score > 0)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, word, uses, score FROM r WHERE rank <= 10
""")
