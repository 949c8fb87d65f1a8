"""Members ranked by the reactions they draw, those from influential members counting more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import materialize

#: The share of a score that comes from reactions; the rest is dealt equally.
DAMPING = 0.85
#: The greatest relative error of any score.
TOLERANCE = 0.001
#: Steps between two looks at the error.
STEPS = 4


def member_influence(pairs: DataFrame) -> DataFrame:
    """The score of every member in ``pairs`` (reactor_id, author_id, reactions).

    A member passes their score on to the authors they react to, in the shares of their
    reactions; who reacts to nobody passes it on to all alike. Scores sum to 1.

    Steps are repeated until no score can be off by more than ``TOLERANCE``: each
    step shrinks the total distance to the solution at least by the factor ``DAMPING``, so
    the distance left is at most DAMPING / (1 - DAMPING) times the last change.
    """
    given = pairs.groupBy("reactor_id").agg(F.sum("reactions").alias("given"))
    links = materialize(pairs.join(given, "reactor_id").select("reactor_id", "author_id", (F.col("reactions") / F.col("given")).alias("share")))
    reactors = links.select(F.col("reactor_id").alias("member_id"), F.lit(True).alias("reacts"))
    members = reactors.union(links.select("author_id", F.lit(False))).groupBy("member_id").agg(F.max("reacts").alias("reacts"))
    members = materialize(members)
    count = members.count()
    if not count:
        return members.select("member_id", F.lit(0.0).alias("score"))

    def step(scores: DataFrame) -> DataFrame:
        idle = scores.where(~F.col("reacts")).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("idle")).scalar()
        drawn = links.join(scores.select(F.col("member_id").alias("reactor_id"), "score"), "reactor_id")
        drawn = drawn.groupBy(F.col("author_id").alias("member_id")).agg(F.sum(F.col("share") * F.col("score")).alias("drawn"))
        score = (1 - DAMPING) / count + DAMPING * (F.coalesce("drawn", F.lit(0.0)) + idle / count)
        return scores.join(drawn, "member_id", "left").select("member_id", "reacts", F.col("score").alias("before"), score.alias("score"))

    scores = members.withColumn("score", F.lit(1.0 / count))
    while True:
        for _ in range(STEPS):
            scores = step(scores.select("member_id", "reacts", "score"))
        scores = materialize(scores)
        change, least = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.min("score")).first()
        if change * DAMPING / (1 - DAMPING) <= TOLERANCE * least:
            return scores.select("member_id", "score")
