"""Hard negatives for training on similar pairs: rows of another label that score close below a positive.

An anchor's positives are its highest-scoring rows of the same label. For each positive,
the negatives wanted score within a window below it. Candidates are stored as Parquet in
the order of a Hilbert curve through their components, so that neighbours share a block
of rows. A zone map holds the least and greatest value of each component in a block, and
interval arithmetic turns these into bounds of the scores that an anchor can reach
there: blocks whose bounds miss an anchor's windows are not read for it.

Scores are inner products of components that are scaled and rounded down, so they are
whole numbers and rankings are exact. Equal scores go to the smaller id. Anchors are a
stated query set: they are read in groups of bounded size that follow the curve, and each
task keeps only the best rows of each window.

Rows that ``usable_vectors`` leaves out take no part. Anchors without another row of
their label, and positives without a negative in their window, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.leaders import Leaders
from parley.llm.vectors import as_matrix, usable_vectors
from parley.session import new_scratch_dir

#: Rows of a block, as a power of two.
BLOCK_BITS = 10
#: Bits of each component that place a vector on the curve.
CURVE_BITS = 4
ANCHORS_AT_ONCE = 4_000
#: Scaled components are held within this distance of 0, so that scores fit 64 bits up to 512 components.
GREATEST = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place on a Hilbert curve of each row of whole numbers below 2^bits, as bytes in order of the curve.

    Skilling's method: from the highest bit down, each component exchanges or inverts the
    lower bits of the first one; a Gray code over the components then gives the place.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(is_set, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flip
    planes = np.stack([axes >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, planes.shape[2]).T.astype(np.uint8), axis=1)]


def store_candidates(rows: DataFrame, scale: int) -> DataFrame:
    """The usable rows with whole components ``vector``, stored by label along the curve, in numbered blocks."""
    held = lambda x: F.greatest(F.lit(-GREATEST), F.least(F.lit(GREATEST), F.floor(x * scale)))
    whole = usable_vectors(rows).select("vec_id", "label", F.transform("embedding", held).alias("vector"))
    least, greatest = whole.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    least, width = least or 0, max(1, (greatest or 0) - (least or 0) + 1)

    @F.pandas_udf("binary")
    def curve(vectors: pd.Series) -> pd.Series:
        cells = (np.stack(vectors).astype(np.float64) - least) / width * 2**CURVE_BITS
        return pd.Series(hilbert_keys(np.minimum(cells, 2**CURVE_BITS - 1), CURVE_BITS))

    order = ["label", "curve", "vec_id"]
    placed = whole.withColumn("curve", curve("vector") if greatest is not None else F.lit(b""))
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("curve")
    folder = new_scratch_dir(rows.sparkSession, "candidates")
    placed.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(block, label, ids, vectors) of the stored rows, in ascending order of id; blocks are cut where the label changes."""
    for batch in batches:
        block, label, ids = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("block", "label", "vec_id"))
        vectors = as_matrix(batch.column("vector"))
        cuts = np.flatnonzero((block[1:] != block[:-1]) | (label[1:] != label[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            if end > start:
                order = start + np.argsort(ids[start:end], kind="stable")
                yield int(block[start]), int(label[start]), ids[order], vectors[order]


def zone_map(candidates: DataFrame) -> DataFrame:
    """The least and greatest value of each component in each block, and its label."""

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, label, _, vectors in _blocks(batches):
            row = {"block": block, "label": label, "low": vectors.min(axis=0).tolist(), "high": vectors.max(axis=0).tolist()}
            yield pa.RecordBatch.from_pylist([row], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("block", pa.int64()), ("label", pa.int64()), ("low", longs), ("high", longs)])
    return candidates.mapInArrow(bounds, "block long, label long, low array<long>, high array<long>")


class Windows:
    """The scores that each anchor looks for, as ranges ``least`` to ``most`` below one of its positives.

    Before the positives are known, each anchor has one window that takes all of its own label.
    """

    def __init__(self, anchors: pd.DataFrame, positives: pd.DataFrame | None = None):
        self.own = positives is None
        self.ids = anchors["vec_id"].to_numpy(np.int64)
        self.labels = anchors["label"].to_numpy(np.int64)
        self.vectors = np.stack(anchors["vector"].to_list()).astype(np.int64)
        if self.own:
            self.anchor = np.arange(len(self.ids))
            self.least, self.most = np.full(len(self.ids), np.iinfo(np.int64).min), np.full(len(self.ids), np.iinfo(np.int64).max)
        else:
            place = {anchor: i for i, anchor in enumerate(self.ids.tolist())}
            self.anchor = positives["anchor_id"].map(place).to_numpy(np.int64)
            self.least, self.most = positives["least"].to_numpy(np.int64), positives["most"].to_numpy(np.int64)

    def open_for(self, label: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which windows rows of a label may meet whose components lie between ``low`` and ``high``."""
        up, down = np.maximum(self.vectors, 0).astype(float), np.minimum(self.vectors, 0).astype(float)
        # Doubles round these sums by far less than one part in 10^12.
        least, most = up @ low + down @ high, up @ high + down @ low
        slack = 1e-12 * (up @ np.abs(high) + up @ np.abs(low) - down @ np.abs(high) - down @ np.abs(low))
        fits = (self.labels == label) == self.own
        return np.flatnonzero(fits[self.anchor] & ((most + slack)[self.anchor] >= self.least) & ((least - slack)[self.anchor] <= self.most))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; by doubles as long as these hold them."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _above(scores: np.ndarray, row: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many scores of each given row, sorted from high to low, exceed a limit: a binary search in all rows at once."""
    low, high = np.zeros(len(row), np.int64), np.full(len(row), scores.shape[1])
    while (low < high).any():
        middle = (low + high) // 2
        exceeds = (low < high) & (scores[row, np.minimum(middle, scores.shape[1] - 1)] > most)
        low, high = np.where(exceeds, middle + 1, low), np.where(exceeds, high, np.minimum(high, middle))
    return low


def _best_in_windows(candidates: DataFrame, zones: DataFrame, windows: Windows, top: int) -> DataFrame:
    """(window, vec_id, score): the ``top`` candidates of each window by score."""
    shared = candidates.sparkSession.sparkContext.broadcast(windows)

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for zone in batches:
            meets = [len(shared.value.open_for(z.label, np.asarray(z.low), np.asarray(z.high))) > 0 for z in zone.itertuples()]
            yield zone.loc[meets, ["block"]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        best = Leaders(len(wanted.anchor), top)
        for _, label, ids, vectors in _blocks(batches):
            meets = wanted.open_for(label, vectors.min(axis=0), vectors.max(axis=0))
            if not len(meets):
                continue
            anchors, row = np.unique(wanted.anchor[meets], return_inverse=True)
            scores = _products(wanted.vectors[anchors], vectors)
            # Best first, equal scores by id; the rows of a window then lie side by side.
            order = np.argsort(-scores, axis=1, kind="stable")
            scores = np.take_along_axis(scores, order, axis=1)
            above = _above(scores, row, wanted.most[meets])
            for place in range(top + wanted.own):
                at = above + place
                inside = at < scores.shape[1]
                at, slot, line = at[inside], meets[inside], row[inside]
                found = scores[line, at]
                id = ids[order[line, at]]
                fits = (found >= wanted.least[slot]) & (id != wanted.ids[anchors][line])
                best.offer(slot[fits], found[fits], id[fits])
        yield pa.RecordBatch.from_arrays([pa.array(best.slot), pa.array(best.id), pa.array(best.score)], ["window", "vec_id", "score"])

    blocks = zones.mapInPandas(needed, "block long").distinct()
    found = candidates.join(blocks, "block", "left_semi").mapInArrow(search, "window long, vec_id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _anchor_groups(anchors: DataFrame) -> Iterator[pd.DataFrame]:
    """The anchors in groups of about ``ANCHORS_AT_ONCE`` that lie together on the curve."""
    groups = -(-anchors.count() // ANCHORS_AT_ONCE)
    cuts = [i / groups for i in range(1, groups)]
    borders = anchors.agg(F.percentile_approx("block", cuts)).first()[0] if cuts else []
    for after, last in zip([None, *borders], [*borders, None]):
        group = anchors
        if after is not None:
            group = group.where(F.col("block") > after)
        if last is not None:
            group = group.where(F.col("block") <= last)
        group = group.select("vec_id", "label", "vector").toPandas()
        if len(group):
            yield group


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: Callable[[Column], tuple[Column, Column]] = lambda score: (F.ceil(score / 2), F.floor(score * 95 / 100)),
    scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    ``window`` gives the least and greatest score of a negative for that of the positive.
    """
    spark = rows.sparkSession
    candidates = store_candidates(rows, scale)
    folder = new_scratch_dir(spark, "hard-negatives")
    zone_map(candidates).write.parquet(f"{folder}/zones")
    zones = spark.read.parquet(f"{folder}/zones")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(f"{folder}/found")
    for anchors in _anchor_groups(candidates.where(is_anchor)):
        best = _best_in_windows(candidates, zones, Windows(anchors), positives)
        least, most = window(F.col("score").cast("decimal(20,0)"))
        best = best.select("window", "vec_id", "score", least.cast("long").alias("least"), most.cast("long").alias("most")).toPandas()
        best = best[best["least"] <= best["most"]].reset_index(drop=True)
        if best.empty:
            continue
        best["anchor_id"] = anchors["vec_id"].to_numpy()[best["window"]]
        pairs = spark.createDataFrame(
            [(i, *map(int, pair)) for i, pair in enumerate(zip(best["anchor_id"], best["vec_id"], best["score"]))],
            "window long, anchor_id long, positive_id long, positive_score long",
        )
        found = _best_in_windows(candidates, zones, Windows(anchors, best), negatives)
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(pairs), "window")
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")
