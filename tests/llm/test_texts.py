"""Operators that judge texts one by one, against plain restatements. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

from pyspark import SparkContext
from pyspark.sql import functions as F

from parley.llm import chat_format, decontaminate, personal_data, quality_rules, token_rollup, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c a b c a b c", "é ü ß | # x\n\nline\nline\n line", "w " * 30_000, "7" * 5_000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, stats string")


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choice(["<", "|", "\\", "[", "INST]", "/INST]", "s>", "/s>", "a", "<|end|>"]) for _ in range(8))
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert not re.search(r"<\||</?s>|\[/?INST\]", chat_format.escape(text))


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 1, "message", "user", "hel"), (1, 0, 2, "delta", "user", "lo"),
        (1, 1, 3, "message", "assistant", "bad"), (1, 1, 4, "regenerate", None, None), (1, 1, 5, "delta", None, "good"),
        (1, 2, 6, "message", "user", "typo"), (1, 2, 7, "edit", None, "fixed"),
        (1, 3, 8, "message", "assistant", "gone"), (1, 3, 9, "delete", None, None),
        (None, None, 1, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    pieces = chat_format.format_conversations(events)
    got = {r.conv_id: r for r in chat_format.read_back(pieces).collect()}
    turns = "user\nhello\nassistant\ngood\nuser\nfixed\n"
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (3, 4)
    assert got[1].loss_sha256 == hashlib.sha256(b"good").hexdigest()
    assert (got[None].n_turns, got[None].loss_chars) == (1, 0)
    assert chat_format.read_back(chat_format.format_conversations(events.limit(0))).count() == 0


def _base_spans(text):
    """The four basic kinds by plain regular expressions."""
    digits = lambda value: re.sub("[^0-9]", "", value)
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and personal_data.passes_luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    found = [(m.start(), k, n, m.end()) for k, (n, p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m.group())]
    return [(name, start, end) for start, _, name, end in sorted(found)]


def test_basic_personal_data_equals_regular_expressions():
    rng = random.Random(5)
    parts = ["a.b", "@", "c.de", ".", "12", "255", "4111111111111111", " ", "-", "+1 (555) 123-4567", "x", "1.2.3.4", "\n", "é", "00"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.KINDS[:4]] == _base_spans(text), text


def test_account_numbers_are_read_whole_and_all():
    """The numbers are the well-known examples of their countries."""
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for before in ("", " ", " of the account holder: ", " " + "x" * 44 + " "):
        assert personal_data.mask(f"IBAN{before}{german}.") == f"IBAN{before}<iban>."
    for between in (" ", ", ", " or, for payments in pounds, "):
        assert personal_data.mask(f"IBAN {german}{between}{british} OK") == f"IBAN <iban>{between}<iban> OK"
    assert personal_data.mask(f"IBAN AB12 {german}") == "IBAN AB12 <iban>"
    assert personal_data.mask(f"Iban: {german}; IBAN {british}") == "Iban: <iban>; IBAN <iban>"
    assert personal_data.mask(f"IBAN {'x' * 60} {german}") == f"IBAN {'x' * 60} {german}"


def test_secrets_are_found_in_any_letters():
    """The secrets are made up for the test."""
    for cue in ("password", "Password", "PASSWORD", "PassWord", "API_KEY", "Api_key", "Token", "SECRET", "Passwd"):
        assert personal_data.mask(f"\u0130\u0130 {cue}=Sommer2024 ok") == f"\u0130\u0130 {cue}=<secret> ok"


def test_other_personal_data_and_masking(spark):
    text = "IBAN DE89 3704 0044 0532 0130 00 OK, password=abc12345x, see https://u:pw@host.example/x and a.b@c.de"
    assert personal_data.mask(text) == "IBAN <iban> OK, password=<secret>, see <login> and <email>"
    docs = _docs(spark, [*ODD_TEXTS, text])
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(ODD_TEXTS) + 1
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


def _distance(pattern, text):
    """(fewest edits, leftmost end) of a pattern anywhere in a text, cell by cell."""
    row = list(range(len(pattern) + 1))
    best = (row[-1], 0)
    for end, char in enumerate(text, 1):
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (p != char)))
        row = new
        if row[-1] < best[0]:
            best = (row[-1], end)
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(7)
    for _ in range(800):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 60))) + pattern[rng.randint(0, 3) :]
        assert decontaminate.find_nearest(pattern, text) == _distance(pattern, text)


def test_items_are_found_despite_small_edits(spark):
    item = "The quick brown fox jumps over the lazy dog and then runs home across the wide green fields."
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "?!")], "item_id long, text string")
    edited = "Intro. " + item.upper().replace("FOX", "FIX").replace(" LAZY ", "\nlazy, ") + " More."
    docs = _docs(spark, [*ODD_TEXTS, edited, item[:50], "clean words only"])
    found = decontaminate.contamination_report(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(len(ODD_TEXTS), 1, 1)}
    assert edited[found[0].start : found[0].end].startswith("THE QUICK") and edited[: found[0].end].endswith("FIELDS")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    named = docs.withColumnRenamed("stats", "matches")
    assert {r.matches for r in decontaminate.drop_contaminated(named, items).collect()} == {"en"}


def test_blocks_of_items_are_sent_one_at_a_time_and_none_is_lost(spark, monkeypatch):
    texts = [" ".join(f"item{i}word{k}" for k in range(12)) for i in range(20)]
    items = spark.createDataFrame([*enumerate(texts), (5, texts[5]), (90, None), (91, "")], "item_id long, text string")
    docs = _docs(spark, [*ODD_TEXTS, *(f"{a} and {b}" for a, b in zip(texts, texts[7:])), f"see {texts[19]}", f"see {texts[19]}"])
    sent, send = [], SparkContext.broadcast

    def broadcast(context, value):
        if isinstance(value, list):
            assert not any(os.path.exists(path) for path in sent)
        shared = send(context, value)
        if isinstance(value, list):
            sent.append(shared._path)
        return shared

    whole = decontaminate.find_items(docs, items).collect()
    monkeypatch.setattr(SparkContext, "broadcast", broadcast)
    parts = decontaminate.find_items(docs, items, block_chars=500)
    assert len(sent) > 4 and parts.columns == [*docs.columns, "matches"]
    found = lambda rows: {r.doc_id: (r.text, sorted(r.matches)) for r in rows}
    assert found(parts.collect()) == found(whole) and sum(len(r.matches) for r in whole) == 29


def test_rule_counts_and_verdicts(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    texts = [*ODD_TEXTS, prose, prose.replace(" ", "*** ")]
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
    assert got[len(ODD_TEXTS)].kept and not got[len(ODD_TEXTS) + 1].kept and not got[0].kept


def test_url_verdicts_equal_a_scan_of_the_list(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "a.example.org/x": "block"}
    urls = [None, "", "no scheme", "http://example.net", "https://A.Example.NET/en/1?x#y", "http://example.net/eng/", "http://net/",
            "http://xnet/", "http://b.example.com/de/a/b", "http://a.example.org/x", "http://a.example.org/x/y", "http://x.net/a"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame(list(rules.items()), "rule string, verdict string")

    def expected(url):
        match = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = []
        for rule in rules:
            name, _, rest = rule.partition("/")
            below = path.startswith("/" + rest) if rule.endswith("/") else path == "/" + rest
            if (host == name or host.endswith("." + name)) and below:
                fits.append(rule)
        best = max(fits, key=len, default=None)
        return host, path, best, rules.get(best, "allow")

    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed).collect()}
    assert got == {i: expected(url) for i, url in enumerate(urls)}
    assert {r.verdict for r in url_filter.filter_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_token_batches_add_up_and_may_be_committed_again(spark, tmp_path):
    folder = str(tmp_path / "rollup")
    frame = lambda *rows: spark.createDataFrame(list(rows), "source string, lang string, tokenizer string, old_tokens long, new_tokens long")
    token_rollup.commit_changes(frame(("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 0)), folder, "one")
    changes = frame(("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None))
    for _ in range(2):
        token_rollup.commit_changes(changes, folder, "two")
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollup.token_totals(spark, folder).collect()}
    assert got == {("a", "en"): (1, 12), (None, None): (1, 0)}


def test_token_totals_equal_a_recount_after_any_changes(spark, tmp_path):
    rng = random.Random(9)
    folder, held, batches = str(tmp_path / "rollup"), {}, []
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    for _ in range(4):
        changes = []
        for doc in range(30):
            old, new = held.get(doc), rng.choice([None, rng.randint(0, 99)])
            if old is not None or new is not None:
                changes.append(("ab"[doc % 2], rng.choice(["en"]), "v1", old, new))
                held[doc] = new
        batches.append(changes)
    for number, changes in enumerate(batches):
        token_rollup.commit_changes(spark.createDataFrame(changes, schema), folder, f"day {number}")
    # A batch that was committed by mistake is committed again without rows.
    token_rollup.commit_changes(spark.createDataFrame(batches[0], schema), folder, "mistake")
    token_rollup.commit_changes(spark.createDataFrame([], schema), folder, "mistake")
    got = {r.source: (r.documents, r.tokens) for r in token_rollup.token_totals(spark, folder).collect()}
    left = lambda source: [n for doc, n in held.items() if n is not None and "ab"[doc % 2] == source]
    assert got == {source: (len(left(source)), sum(left(source))) for source in "ab"}


def test_versions_of_documents_become_changes_of_counts(spark, tmp_path):
    vocabulary = tmp_path / "bytes.tiktoken"
    vocabulary.write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    kind = "struct<source:string,lang:string,text:string>"
    changes = [(None, ("a", "en", "four")), (("a", "en", "four"), ("b", None, "é")), (("b", "de", None), None), (None, (None, None, ""))] * 2
    got = token_rollup.counted(spark.createDataFrame(changes, f"old {kind}, new {kind}"), str(vocabulary)).collect()
    want = [("a", "en", None, 4), ("a", "en", 4, None), ("b", None, None, 2), ("b", "de", 0, None), (None, None, None, 0)] * 2
    assert Counter((r.source, r.lang, r.old_tokens, r.new_tokens) for r in got) == Counter(want) and {r.tokenizer for r in got} == {"bytes"}


def test_a_conversation_is_rendered_in_order_by_many_tasks(spark):
    rng = random.Random(12)
    rows = [(conv, turn, rng.choice(["user", "assistant"]), f"{turn} " * rng.randint(0, 3)) for conv in (1, 2) for turn in range(300) for _ in range(1 + turn % 2)]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string").repartition(7)
    pieces = chat_format.format_conversations(chat_format.as_events(shuffled))
    got = {r.conv_id: r for r in chat_format.read_back(pieces).collect()}
    for conv in (1, 2):
        turns = sorted(row[1:] for row in rows if row[0] == conv)
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (450, hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def _least_edits(pattern, text):
    """Edits between a pattern and the part of a text that is nearest to it."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(pattern, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (char != other), above[j] + 1, row[j - 1] + 1))
    return min(row)


def test_items_are_found_wherever_few_edits_lead_to_them(spark):
    rng = random.Random(10)
    prose = lambda n: " ".join("".join(rng.choices("abcde", k=rng.randint(2, 6))) for _ in range(n))
    items = [(i, prose(12)) for i in range(6)]
    texts = []
    for number in range(60):
        chars = list(items[number % 6][1])
        for _ in range(number % 7):
            chars[rng.randrange(len(chars))] = rng.choice(["", "a", "x", "bc"])
        texts.append((number, f"{prose(8)} {''.join(chars)} {prose(8)}"))
    found = decontaminate.find_items(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, match.item_id): match.distance for r in found.collect() for match in r.matches}
    want = {}
    for doc, text in texts:
        for item, words in items:
            pattern = decontaminate.plain(words)
            edits = _least_edits(pattern, decontaminate.plain(text))
            if edits <= int(len(pattern) * 0.05):
                want[doc, item] = edits
    assert got == want and len(want) > 20


def test_short_items_are_reported_but_drop_nothing(spark):
    docs = spark.createDataFrame([(i, f"yes they said {i}") for i in range(5)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes")], "item_id long, text string")
    assert [r.words for r in decontaminate.contamination_report(docs, items).collect()] == [1] * 5
    assert decontaminate.drop_contaminated(docs, items).count() == 5
    assert decontaminate.drop_contaminated(docs, items, least_words=1).count() == 0


def test_rules_are_ordered_by_what_they_reject_in_their_time(spark):
    docs = spark.createDataFrame([(f"text {i} " * 50,) for i in range(300)], "text string")
    slow = lambda: F.length(F.regexp_replace(F.repeat("text", 20), "[a-z]+[0-9]", "")) > 0
    rules = {"rejects nothing": lambda: F.col("n_words") < 0, "slow": slow, "quick": lambda: F.col("n_words") > 1}
    assert quality_rules.order_rules(docs, rules) == ["quick", "slow", "rejects nothing"]


def test_token_counts_follow_the_vocabulary(spark, tmp_path):
    import base64

    ranks = [bytes([b]) for b in range(256)] + [b"ab", b"abab"]
    (tmp_path / "tiny.tiktoken").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks)))
    docs = spark.createDataFrame([("abab",), ("abc",), (None,), ("",)], "text string")
    counted = docs.select("text", token_rollup.token_count(spark, F.col("text"), str(tmp_path / "tiny.tiktoken")).alias("n"))
    assert [r.n for r in counted.collect()] == [1, 2, 0, 0]
