"""Rebuild conversations from their event logs and render them for training.

A log holds events: ``message`` begins a message at a turn, ``delta`` appends to
it, ``edit`` replaces its text, ``regenerate`` empties it for new deltas and
``delete`` takes it back. Logs are partitioned by conversation and turn and sorted by
sequence; each task then folds events into messages in one pass, holding a
single message at a time, and renders each as a piece of the conversation. The
pieces in order are the conversation, so no conversation must fit in memory, and a
long one is folded and rendered by many tasks.

A piece marks the turn, names its role and ends with a mark. Control strings
inside roles and texts, of this template and of other common ones, get a
backslash after their first character, which ``unescape`` takes out again; texts
without control strings stay as they are.

Null texts and roles count as empty. Events that follow no message at their turn
begin one with an empty text. Rows with a null conversation form one conversation,
null turns come first, repeated ``message`` rows are messages of their own, and
events with equal sequence go by kind, role and text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
PIECE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
PIECE_COLUMNS = "turn long, role string, piece string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """The text with every control string broken by one more backslash."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message as a piece of a conversation, and where its text stands in it."""
    head = f"{TURN}{escape(role)}{TEXT}"
    body = escape(text)
    return f"{head}{body}{END}", len(head), len(head) + len(body)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def fold(events: Iterator[dict]) -> Iterator[dict]:
    """The final messages of sorted events, in order."""
    place, message = None, None
    for event in events:
        here = (event["conv_id"], event["turn"])
        if message and (here != place or event["kind"] == "message"):
            yield message | {"text": "".join(message["text"])}
            message = None
        place, kind = here, event["kind"]
        if kind == "delete":
            message = None
            continue
        if message is None:
            message = {"conv_id": here[0], "turn": here[1], "role": event["role"] or "", "text": []}
        if kind in ("edit", "regenerate"):
            message["text"] = []
        if kind != "regenerate":
            message["text"].append(event["text"] or "")
    if message:
        yield message | {"text": "".join(message["text"])}


def _batched(rows: Iterator[dict], schema: pa.Schema, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about so many characters."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += 50 + len(row.get("piece") or "")
        if size > chars:
            yield pa.RecordBatch.from_pylist(kept, schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_pylist(kept, schema)


def format_conversations(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """The rendered pieces of every conversation: conv_id, turn, role, piece, loss_start, loss_end.

    ``events`` has conv_id, turn, seq, kind, role and text. The loss mask covers the
    texts of ``loss_role``: code points of the piece, null for other roles. Pieces of
    one turn are numbered by ``part``; joined by turn and part they are the conversation.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int64()), ("turn", pa.int64()), ("role", pa.string())]
        + [("piece", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
    )

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[dict]:
            place, part = None, 0
            for message in fold(_rows(batches)):
                here = (message["conv_id"], message["turn"])
                place, part = here, part + 1 if here == place else 0
                piece, start, end = render(message["role"], message["text"])
                mask = (start, end) if message["role"] == loss_role else (None, None)
                yield message | {"part": part, "piece": piece, "loss_start": mask[0], "loss_end": mask[1]}

        yield from _batched(pieces(), schema)

    log = events.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "seq", "kind", "role", "text")
    ordered = log.repartition("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "seq", "kind", "role", "text")
    return ordered.mapInArrow(rendered, f"conv_id long, part long, {PIECE_COLUMNS}")


def read_back(pieces: DataFrame) -> DataFrame:
    """What rendered conversations say, one row each, read from the pieces alone.

    conv_id, n_turns, ``turns_sha256`` of role, newline, text, newline of each turn,
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, and
    ``formatted_chars``. Digests run along with the rows, so length is no limit.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            row = turns = loss = None
            finished = lambda: row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
            for piece in _rows(batches):
                if row is None or piece["conv_id"] != row["conv_id"]:
                    if row:
                        yield finished()
                    row = {"conv_id": piece["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                text = piece["piece"]
                for role, body in PIECE.findall(text):
                    row["n_turns"] += 1
                    turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                if piece["loss_start"] is not None:
                    learned = unescape(text[piece["loss_start"] : piece["loss_end"]])
                    row["loss_chars"] += len(learned)
                    loss.update(learned.encode())
                row["formatted_chars"] += len(text)
            if row:
                yield finished()

        yield from _batched(conversations(), schema)

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part")
    return ordered.mapInArrow(
        summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def as_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations, one row for each turn, as a log of whole messages."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
