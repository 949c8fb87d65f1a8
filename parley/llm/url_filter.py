"""Allow or block URLs by a list of canonical URLs that may be very long.

A listed entry is a host and a path without scheme, query and fragment, like
``example.net/en/``. It fits its host and all subdomains. A path that ends in a
slash covers all below it, any other only itself. The longest fitting entry wins.

Each URL is looked up under every host and path that an entry could have. A
blocked Bloom filter, one 64-bit word for each key, sorts out nearly all of
these look-ups on the spot; only possible hits go to the exact hash join, which
removes the false ones. The filter has a greatest size, beyond which more false
hits reach the join and the verdicts stay the same.

URLs that are null or have no ``://`` have an empty host and path and fit no
entry. Null entries are ignored; of equal entries with different verdicts,
``block`` wins. Equal URLs are looked up once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of the filter: one for four entries, and 16 MB at most.
ENTRIES_PER_WORD, MOST_WORDS = 4, 1 << 21


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host of a URL and its path up to the query or fragment; both empty without ``://``."""
    parts = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    after = F.regexp_extract(url, parts, 1), F.regexp_extract(url, parts, 2)
    host, path = (F.coalesce(part, F.lit("")) for part in after)
    return F.translate(host, UPPER, LOWER), path


def _host_endings(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.")
    ending = lambda k: F.array_join(F.slice(labels, F.size(labels) - k + 1, k), ".")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))), ending)


def _path_beginnings(path: Column, most: int) -> Column:
    """The path up to each slash, and the whole of it."""
    parts = F.split(path, "/")
    depth = F.least(F.size(parts) - 1, F.lit(most))
    upto = lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))
    folders = F.when(depth > 0, F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), upto)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(folders, F.array(path)))


def _slot(key: Column, words: int) -> tuple[Column, Column]:
    """The word of a key in the filter, and its four bits there."""
    name = F.xxhash64(key)
    place = lambda shift: F.shiftrightunsigned(name, shift).bitwiseAND(F.lit(63)).cast("int")
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), place(shift))
    bits = bit(40).bitwiseOR(bit(46)).bitwiseOR(bit(52)).bitwiseOR(bit(58))
    return F.pmod(F.xxhash64(name), F.lit(words)).cast("long"), bits


def _bloom_test(entries: DataFrame, words: int):
    """A function of (word, bits) that is false only for keys that are not in ``entries``."""
    word, bits = _slot(F.col("rule"), words)
    filled = entries.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(words, np.int64)
    for row in filled.toLocalIterator():
        table[row.word] = row.bits
    shared = entries.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf(BooleanType())
    def possible(word: pd.Series, bits: pd.Series) -> pd.Series:
        return (shared.value[word.to_numpy()] & bits) == bits

    return possible


def filter_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits its ``url`` (else null) and the ``verdict``.

    ``listed`` has ``rule`` and ``verdict``; URLs that no rule fits get ``otherwise``. Columns of
    these four names that ``pages`` already has are replaced.
    """
    others = [column for column in pages.columns if column not in ("host", "path", "rule", "verdict")]
    entries = listed.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    size = entries.agg(
        F.count("*").alias("n"),
        F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))).alias("labels"),
        F.max(F.size(F.split("rule", "/")) - 1).alias("depth"),
    ).first()
    host, path = host_and_path(F.col("url"))
    placed = pages.select(*others, host.alias("host"), path.alias("path"))
    if not size.n:
        return placed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    words = min(MOST_WORDS, size.n // ENTRIES_PER_WORD + 64)
    word, bits = _slot(F.col("rule"), words)
    keys = (
        placed.select("host", "path")
        .where("host <> ''")
        .distinct()
        .withColumn("ending", F.explode(_host_endings(F.col("host"), size.labels)))
        .withColumn("beginning", F.explode(_path_beginnings(F.col("path"), size.depth)))
        .select("host", "path", F.concat("ending", "beginning").alias("rule"))
    )
    hits = keys.where(_bloom_test(entries, words)(word, bits)).join(entries, "rule")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return placed.join(best, ["host", "path"], "left").select(
        *others, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
