"""Remove passages that stand in the corpus more than once, byte by byte.

A passage of ``length`` bytes is repeated if the same bytes also start anywhere
else, in another text or in the same one. Finding all of them means sorting all
suffixes of the corpus; three things keep that small:

* **Difference cover.** Positions are sampled by a set of remainders that holds
  every difference, so any two equal passages have a sample at the same distance
  from their starts. The samples, a sixteenth of all positions for long
  passages, are named and sorted first; suffixes near no repeated sample are
  unique and are never looked at again.
* **Names instead of bytes.** Suffixes are sorted by 64-bit names of their first
  ``length`` bytes, so that long ties cost no more than short ones. A wrong match
  needs a suffix near a repeated sample and equal names of different bytes.
* **Buckets.** Names are dealt into ranges, each sorted on its own, so memory is
  bounded by the size of a bucket. Each block of texts sends a name once and gets
  back one bit for it, so copies by the thousand don't pile up.

Texts are judged as UTF-8 bytes, null as empty, and passages never cross from one
text into the next. Equal texts of at least ``length`` bytes are removed whole.
Texts shorter than that are never touched. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Remainders that hold every difference: the doublings of these numbers by each modulus.
COVERS = {7: (1,), 21: (3, 7), 73: (1,), 273: (1, 91, 117)}
ODD = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20


def difference_cover(length: int) -> tuple[int, frozenset[int]]:
    """The modulus and remainders to sample passages of ``length`` bytes by."""
    modulus = max((m for m in COVERS if m <= 0.7 * length), default=None)
    if modulus is None:
        raise ValueError("passages must have at least 10 bytes")
    cover: set[int] = set()
    for number in COVERS[modulus]:
        while number not in cover:
            cover.add(number)
            number = number * 2 % modulus
    return modulus, frozenset(cover)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` modulo 2**64."""
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class TextBlock:
    """Some texts laid end to end, with names for windows of their bytes."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.modulus, self.cover = difference_cover(length)
        copies: dict[bytes, int] = {}
        bodies: dict[bytes, bytes] = {}
        for key, count, body in zip(*(table[c].to_pylist() for c in ("key", "copies", "body"))):
            copies[key] = copies.get(key, 0) + count
            if body is not None:
                bodies[key] = body
        texts = [zstandard.decompress(body) for body in bodies.values()]
        self.keys, self.copies = list(bodies), [copies[key] for key in bodies]
        sizes = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        room = 1 << int(len(self.data)).bit_length()
        sums = (self.data + np.uint64(1)) * _powers(int(ODD), room)[: len(self.data)]
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(sums, out=self.sums[1:])
        self.back = _powers(pow(int(ODD), -1, 1 << 64), room)

    def names(self, at: np.ndarray, width: int) -> np.ndarray:
        """The names of the windows of ``width`` bytes that start at ``at``."""
        names = (self.sums[at + width] - self.sums[at]) * self.back[at]
        names ^= names >> np.uint64(32)
        names *= ODD
        return names ^ (names >> np.uint64(29))

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and their names; windows are so short that each passage holds one at every remainder."""
        width = self.length - self.modulus + 1
        places = np.array(sorted(self.cover))
        found = []
        for start, end in zip(self.starts, self.ends):
            room = end - start - width + 1
            if room > 0:
                rounds = np.arange(0, room, self.modulus)[:, None]
                at = (rounds + places).ravel()
                found.append(start + at[at < room])
        at = np.concatenate(found) if found else np.empty(0, np.int64)
        return at, self.names(at, width)

    def candidates(self, repeated_samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions less than a modulus before a repeated sample, and the names of the passages there."""
        change = np.zeros(len(self.data) + 1, np.int32)
        text = np.searchsorted(self.ends, repeated_samples, side="right")
        np.add.at(change, np.maximum(repeated_samples - self.modulus + 1, self.starts[text]), 1)
        np.add.at(change, repeated_samples + 1, -1)
        near = np.cumsum(change)[:-1] > 0
        for end in self.ends:
            near[max(0, end - self.length + 1) : end] = False
        at = np.flatnonzero(near)
        return at, self.names(at, self.length)

    def removals(self, repeated: np.ndarray) -> Iterator[tuple[bytes, list[tuple[int, int]], str]]:
        """(key, spans, digest of the rest) of each text that loses bytes."""
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + self.length, -1)
        gone = np.cumsum(change)[:-1] > 0
        for key, copies, start, end in zip(self.keys, self.copies, self.starts, self.ends):
            mask = np.ones(end - start, bool) if copies > 1 else gone[start:end]
            if mask.any():
                edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
                kept = self.data[start:end][~mask].tobytes()
                yield key, list(zip(edges[::2].tolist(), edges[1::2].tolist())), hashlib.sha256(kept).hexdigest()


def _pack(length: int, blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each different text of a task once, compressed, with its number of copies there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies: dict[bytes, int] = {}
        for batch in batches:
            keys, bodies = [], []
            for text in batch["text"]:
                body = text.as_buffer()
                key = hashlib.md5(body).digest()
                if key not in copies:
                    keys.append(key)
                    bodies.append(zstandard.compress(body, 1))
                copies[key] = copies.get(key, 0) + 1
            yield _packed_rows(keys, [1] * len(keys), bodies)
        more = [key for key, count in copies.items() if count > 1]
        yield _packed_rows(more, [copies[key] - 1 for key in more], [None] * len(more))

    def _packed_rows(keys: list[bytes], copies: list[int], bodies: list[bytes | None]) -> pa.RecordBatch:
        block = [int.from_bytes(key[:7]) % blocks for key in keys]
        columns = [pa.array(block, pa.int64()), pa.array(keys, pa.binary()), pa.array(copies, pa.int64()), pa.array(bodies, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["block", "key", "copies", "body"])

    return pack


NAMES_SCHEMA = "bucket long, block long, step int, names binary"
MARKS_SCHEMA = "bucket long, block long, step int, size long, repeated binary"


def _dealt(block: int, step: int, names: np.ndarray, buckets: int) -> pa.Table:
    """The different names of a block in order, cut into the ranges of the buckets."""
    names = np.unique(names)
    bucket = (names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    numbers, firsts = np.unique(bucket, return_index=True)
    parts = [part.tobytes() for part in np.split(names, firsts[1:])] if len(names) else []
    columns = [numbers.astype(np.int64), np.full(len(parts), block), np.full(len(parts), step, np.int32), pa.array(parts, pa.binary())]
    return pa.table(columns, ["bucket", "block", "step", "names"])


def _mark_repeated(table: pa.Table) -> pa.Table:
    """For each block's names in a bucket, one bit each: whether another block sent the name too."""
    parts = [np.frombuffer(part, np.uint64) for part in table["names"].to_pylist()]
    names = np.sort(np.concatenate(parts))
    repeated = np.unique(names[1:][names[1:] == names[:-1]])
    bits = []
    for part in parts:
        at = np.searchsorted(repeated, part)
        hit = repeated[np.minimum(at, len(repeated) - 1)] == part if len(repeated) else np.zeros(len(part), bool)
        bits.append(np.packbits(hit).tobytes())
    sizes = pa.array([len(part) for part in parts], pa.int64())
    return pa.table([table["bucket"], table["block"], table["step"], sizes, pa.array(bits, pa.binary())], ["bucket", "block", "step", "size", "repeated"])


def _repeated_at(at: np.ndarray, names: np.ndarray, marks: pa.Table, step: int) -> np.ndarray:
    """The positions whose names are repeated, in this block or according to its marks."""
    known, which, counts = np.unique(names, return_inverse=True, return_counts=True)
    rows = sorted((r for r in marks.select(["bucket", "step", "size", "repeated"]).to_pylist() if r["step"] == step), key=lambda r: r["bucket"])
    bits = [np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["size"]) for r in rows]
    repeated = (np.concatenate(bits) > 0) if bits else np.zeros(0, bool)
    return at[((counts > 1) | repeated)[which]]


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """The texts that lose bytes: ``key`` (MD5 of the text), ``spans`` to remove and ``kept_sha256`` of the rest."""
    long_texts = docs.select("text").where(F.octet_length("text") >= length)
    total = long_texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, buckets = total // BLOCK_BYTES + 1, total // BUCKET_BYTES + 1
    texts = long_texts.mapInArrow(_pack(length, blocks), "block long, key binary, copies long, body binary")
    by_block = texts.groupBy("block")

    def sample_names(key: tuple, table: pa.Table) -> pa.Table:
        return _dealt(key[0].as_py(), 0, TextBlock(table, length).samples()[1], buckets)

    def passage_names(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        block = TextBlock(table, length)
        samples = _repeated_at(*block.samples(), marks, 0)
        return _dealt(key[0].as_py(), 1, block.candidates(samples)[1], buckets)

    def removed(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        block = TextBlock(table, length)
        samples = _repeated_at(*block.samples(), marks, 0)
        passages = _repeated_at(*block.candidates(samples), marks, 1)
        keys, spans, kept = [], [], []
        for key, span, digest in block.removals(passages):
            keys.append(key)
            spans.append([{"start": s, "end": e} for s, e in span])
            kept.append(digest)
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([pa.array(keys, pa.binary()), pa.array(spans, span_type), pa.array(kept, pa.string())], ["key", "spans", "kept_sha256"])

    marked = lambda names: names.groupBy("bucket").applyInArrow(_mark_repeated, MARKS_SCHEMA)
    samples = marked(by_block.applyInArrow(sample_names, NAMES_SCHEMA))
    passages = marked(by_block.cogroup(samples.groupBy("block")).applyInArrow(passage_names, NAMES_SCHEMA))
    return by_block.cogroup(samples.union(passages).groupBy("block")).applyInArrow(
        removed, "key binary, spans array<struct<start:long,end:long>>, kept_sha256 string"
    )


def repeats_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document its bytes, how many are removed in how many spans, and the digest of the remaining ones."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.md5(text)).alias("key"), F.sha2(text, 256).alias("whole")
    )
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    removed = repeated_spans(docs, length)
    return rows.join(removed, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce(size, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size(F.coalesce("spans", F.array())).cast("long"), F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
