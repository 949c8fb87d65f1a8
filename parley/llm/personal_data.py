"""Find and mask personal data in texts.

An Aho-Corasick automaton runs once over each text and stops only at anchors:
at-signs, plus signs, digits, URL schemes and the words that introduce account
numbers and secrets. At each anchor a small parser expands to the boundaries of
the value and validates it, so a text without anchors costs one linear scan.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (12 to 19 digits that
pass the Luhn check), ``phone`` (``+`` and 9 to 15 digits), and beyond these
``login`` (a URL with a user name or password), ``iban`` (account numbers that
pass their check digits and start soon after the word or each other), ``key`` (a
cloud access key) and ``secret`` (the value after ``password=``, ``token:`` and
the like, in small or capital letters). Values of one kind never overlap; those
of different kinds may. Positions are code points, end exclusive.

A null or empty text has no spans. Repeated rows are judged alike, other columns
pass through untouched, and the length of a text is not limited.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: The kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "key", "secret")
SPANS_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/?#@]+@[^\s/?#@]+[^\s]*")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
IBAN_START = re.compile(r" ?[A-Z]{2}[0-9]{2}")
#: How far after the word, or after another number, an account number may start.
IBAN_REACH = 48
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"',;]{8,})")

#: Words that introduce a value, in small letters, with the parser that reads it.
CUES = {
    "akia": "key",
    "iban": "iban",
    "password": "secret",
    "passwd": "secret",
    "token": "secret",
    "secret": "secret",
    "api_key": "secret",
}


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign in ("@", "+", "://"):
        anchors.add_word(sign, (sign, len(sign)))
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for cue, kind in CUES.items():
        anchors.add_word(cue, (kind, len(cue)))
    anchors.make_automaton()
    return anchors


ANCHORS = _automaton()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def passes_iban_check(account: str) -> bool:
    """Whether the check digits of an international account number fit (remainder 1 by 97)."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found: list[tuple[str, int, int]] = []
    ends = dict.fromkeys(KINDS, 0)
    sign_before = -1

    def read(kind: str, match: re.Match | None, valid, group: int = 0) -> None:
        """Values are consumed left to right, whether they turn out valid or not."""
        if match:
            ends[kind] = match.end(group)
            if valid(match.group(group)):
                found.append((kind, match.start(group), match.end(group)))

    # Of all characters only the capital dotted I changes its length in small letters.
    for last, (anchor, length) in ANCHORS.iter(text.replace("\u0130", "I").lower()):
        at = last - length + 1
        if anchor == "digit":
            if at >= ends["ip"] and not (at and text[at - 1] in "0123456789"):
                read("ip", IP.match(text, at), _is_address)
            if at >= ends["card"]:
                read("card", CARD.match(text, at), _is_card)
        elif anchor == "@":
            low = max(ends["email"], sign_before + 1)
            before = text[low:at]
            start = low + len(before.rstrip(LOCAL_CHARS))
            sign_before = at
            domain = DOMAIN.match(text, at + 1) if start < at else None
            if domain:
                ends["email"] = domain.end()
                found.append(("email", start, domain.end()))
        elif anchor == "+":
            if at >= ends["phone"]:
                read("phone", PHONE.match(text, at), lambda v: 9 <= sum(c.isdigit() for c in v) <= 15)
        elif anchor == "://":
            login = LOGIN.match(text, at) if at >= ends["login"] else None
            if login:
                scheme = re.search(r"[A-Za-z][A-Za-z0-9+.-]{0,20}$", text[max(0, at - 21) : at])
                ends["login"] = login.end()
                found.append(("login", at - len(scheme.group()) if scheme else at, login.end()))
        elif anchor == "key":
            read("key", ACCESS_KEY.match(text, at), lambda v: True)
        elif anchor == "iban":
            _read_ibans(text, last + 1, ends, found)
        elif last + 1 >= ends["secret"]:
            read("secret", SECRET.match(text, last + 1), lambda v: any(c.isdigit() for c in v), 1)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _is_address(value: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in value.split(".")]
    return all(len(part) < 4 and int(part) < 256 for part in parts)


def _is_card(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _read_ibans(text: str, at: int, ends: dict[str, int], found: list[tuple[str, int, int]]) -> None:
    """All account numbers that start within reach of ``at`` or of the number before."""
    at, reach = max(at, ends["iban"]), at + IBAN_REACH
    while at < reach and (start := IBAN_START.search(text, at, reach + 3)):
        at = start.end() - 4
        account = IBAN.match(text, at)
        end = _iban_end(text, account) if account else None
        if end:
            found.append(("iban", at, end))
            ends["iban"], reach = end, end + IBAN_REACH
        at = end or at + 1


def _iban_end(text: str, match: re.Match) -> int | None:
    """Where the number ends: the longest reading whose check digits fit, as words in capitals may follow.

    A reading that stops right before another number goes first.
    """
    value, start = match.group(), match.start()
    fitting = [n for n in range(15, len(value) + 1) if value[n - 1] != " " and passes_iban_check(value[:n].replace(" ", ""))]
    return start + max(fitting, key=lambda n: (bool(IBAN_START.match(text, start + n)), n)) if fitting else None


def mask(text: str | None) -> str | None:
    """The text with each value replaced by its kind in angle brackets; overlapping values become one."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, done, covered = [], 0, 0
    for kind, start, end in spans:
        if start >= covered:
            parts += [text[done:start], f"<{kind}>"]
        covered = max(covered, end)
        done = covered
    return "".join([*parts, text[done:]])


@F.pandas_udf(SPANS_TYPE)
def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] for t in batch])


@F.pandas_udf(StringType())
def _masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(mask)


def personal_spans(text: Column) -> Column:
    """The personal data of a text as an array of (kind, start, end)."""
    return _spans(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` brought up to date.

    Documents without personal data stay as they are; none is dropped.
    """
    masked = docs.withColumn("text", _masked("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of e-mail, network, card and phone values, and where every value lies."""
    spans = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = KINDS[:4]
    of_kind = lambda *kinds: F.filter("found", lambda s: s.kind.isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return spans.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
