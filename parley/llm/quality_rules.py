"""Rules that reject poor documents, as a cascade that stops at the first rejection.

A rule is a column that is true for documents to reject. On a sample each rule's
cost and the share it rejects are measured, and the rules are tried in the order
of rejections per second: cheap rules that reject much come first, and an
expensive rule only runs on what the others let through. The order changes the
time, never the verdict.

Everything is built-in column functions. A null text has no words; a rule that
gives null does not reject.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more, all occurrences included.

    Windows are sorted by hash, so equal ones are neighbours and long texts take
    no more than a sort.
    """
    window = lambda w, i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(width))).alias("hash"), i.alias("at"))
    windows = _let(words, lambda w: F.slice(F.transform(w, lambda _, i: window(w, i)), 1, F.greatest(F.size(w) - width + 1, F.lit(0))))
    same = lambda s, x, i: F.coalesce(F.get(s, i).hash == x.hash, F.lit(False))
    repeats = _let(F.sort_array(windows), lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
    places = F.flatten(F.transform(repeats, lambda x: F.array(*(x["at"] + k for k in range(width)))))
    return F.size(F.array_distinct(places)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, repeated lines and repeated words of ``text``."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", words_of(F.col("text")))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
            }
        )
        .drop("_words", "_lines")
    )


#: Reasons to reject a document with the counts of ``measured``.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") > 0.1 * F.col("n_words"),
    "word length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "repeated lines": lambda: F.col("n_dup_lines") > 0.3 * (F.regexp_count("text", F.lit("\n")) + 1),
    "shouting": lambda: F.regexp_count("text", F.lit(r"!!|\?\?")) > 0.1 * F.col("n_words"),
    "capitals": lambda: F.regexp_count("text", F.lit(r"\p{Lu}{2,}")) > 0.3 * F.col("n_words"),
    "no letters": lambda: F.regexp_count("text", F.lit(r"\p{L}+")) < 0.6 * F.col("n_words"),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[], Column]], sample_rows: int = 2000, repeats: int = 50) -> list[str]:
    """The names of ``rules`` by falling rejections per second, measured on a random sample of about ``sample_rows`` documents.

    Each document is judged ``repeats`` times, and the time of the same job without a
    rule is taken off, so that starting a job doesn't count.
    """
    sample = measured(docs.select("text").sample(min(1.0, sample_rows / max(1, docs.count())), 0)).persist()
    repeated = sample.withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def judged(rule: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = repeated.select(F.count_if(rule)).first()[0]
        return rejected, time.perf_counter() - began

    judged(F.length("text") < 0)
    _, idle = judged(F.length("text") < 0)
    gain = {}
    for name, rule in rules.items():
        rejected, seconds = judged(rule())
        gain[name] = rejected / max(seconds - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def passes(rules: dict[str, Callable[[], Column]], order: list[str]) -> Column:
    """Whether no rule rejects a document; rules after the first rejection are not computed."""
    verdict = F.when(rules[order[0]](), False)
    for name in order[1:]:
        verdict = verdict.when(rules[name](), False)
    return verdict.otherwise(True)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document its counts, whether it is too short or repeats itself, and whether it is kept."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = measured(docs.select("doc_id", "text")).withColumn("base_failed", base_failed)
    order = order_rules(docs, RULES)
    return counted.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        F.when(F.col("base_failed"), False).otherwise(passes(RULES, order)).alias("kept"),
    )
