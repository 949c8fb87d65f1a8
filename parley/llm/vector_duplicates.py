"""Near duplicates among vectors of one label, by NN-descent on a graph of neighbours.

Two vectors link if the cosine between them reaches a threshold. Copies come in groups
of any size, so vectors that lie close together are first put into balls: a ball is so
small that all its members link with each other, and it counts as one node from then on.
A group of a million copies is a node with a weight, not a million million pairs.

Every node then keeps a list of its nearest other nodes. Lists start from vectors that lie
side by side in random orders, and are refined by joining the neighbours of each
node with each other: a neighbour of a neighbour is likely a neighbour. A list is
saturated when all its nodes might link; it grows then, for it keeps every node that
might link and, besides these, its nearest others. When no more links turn up, an audit
compares a sample of nodes with all others. If too many links were missed, new random
orders are added and the descent goes on.

The links of single vectors follow from the balls: all members of two balls link, or
none do, where the angle between the balls leaves no doubt; otherwise their members are
compared, block by block.

Rows that ``usable_vectors`` leaves out, and zero vectors, link with nothing. Repeated
rows of an id are one vector. Extra columns are ignored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from parley.llm.graph import connected_components
from parley.llm.vectors import as_matrix, usable_vectors
from parley.session import materialize

log = logging.getLogger(__name__)

#: Neighbours of a list besides those that might link.
NEIGHBOURS = 10
#: Random orders that the lists start from, and rows side by side that are compared in them.
ORDERS, SIDE_BY_SIDE = 3, 128
#: Most neighbours of a node that are joined with each other at once.
JOINED = 64
#: Nodes that the audit compares with all others, on average, and the share of their links that must be known.
AUDITED, RECALL = 1000, 0.98
#: Most members of a ball on either side of a block of comparisons, on average.
BLOCK_MEMBERS = 1000
#: What rounding can do to an angle between vectors of doubles, and to the cosine between their sketches.
ANGLE_SLACK, SKETCH_SLACK = 1e-7, 0.02

NODE = "id long, label long, centre array<double>, radius double, weight long"
PAIR = "a long, b long, near double"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _in_random_order(nodes: DataFrame, seed: int) -> DataFrame:
    """``nodes`` by label and by the sides of random planes on which they lie, so that near ones often meet."""

    @F.pandas_udf("long")
    def sides(centres: pd.Series) -> pd.Series:
        matrix = np.stack(centres)
        planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], 62))
        return pd.Series((matrix @ planes > 0) @ (1 << np.arange(62)))

    order = ["label", "_sides", "id"]
    return nodes.withColumn("_sides", sides("centre")).repartitionByRange(*order).sortWithinPartitions(*order).drop("_sides")


def _side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Columns and centres of up to ``SIDE_BY_SIDE`` consecutive nodes of one label."""
    for batch in batches:
        columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label", "radius", "weight")}
        centres = as_matrix(batch.column("centre"))
        cuts = [0, *np.flatnonzero(np.diff(columns["label"])) + 1, len(centres)]
        for first, end in zip(cuts, cuts[1:]):
            for start in range(first, end, SIDE_BY_SIDE):
                part = slice(start, min(end, start + SIDE_BY_SIDE))
                yield {name: values[part] for name, values in columns.items()}, centres[part]


def _merged(batches: Iterator[pa.RecordBatch], reach: float) -> Iterator[pd.DataFrame]:
    """Nodes that lie side by side, put together where a ball of half the ``reach`` holds them; ``parts`` are their ids."""
    for node, centres in _side_by_side(batches):
        angles = _angle(centres @ centres.T)
        near = angles + node["radius"] <= reach / 2 - ANGLE_SLACK
        np.fill_diagonal(near, True)
        free, rows = np.ones(len(centres), bool), []
        for i in np.argsort(-near.sum(axis=1), kind="stable"):
            if not free[i]:
                continue
            group = np.flatnonzero(near[i] & free)
            centre, radius = centres[i], (angles[i] + node["radius"])[group].max() if len(group) > 1 else node["radius"][i]
            if len(group) > 1:
                mean = _unit((node["weight"][group] @ centres[group])[None])[0]
                around = (_angle(centres[group] @ mean) + node["radius"][group]).max()
                if around < radius:
                    centre, radius = mean, around
            free[group] = False
            ids = node["id"][group]
            rows.append((ids.min(), node["label"][i], centre, radius, node["weight"][group].sum(), ids if len(ids) > 1 else []))
        yield pd.DataFrame(rows, columns=["id", "label", "centre", "radius", "weight", "parts"])


def _balls(vectors: DataFrame, reach: float) -> tuple[DataFrame, DataFrame]:
    """The nodes, and (vec_id, ball) of all vectors. A ball is named by its least vector."""
    nodes = vectors.select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("centre"), F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("weight")
    )
    member = vectors.select("vec_id", F.col("vec_id").alias("ball"))
    longs, doubles = pa.list_(pa.int64()), pa.list_(pa.float64())
    schema = pa.schema(
        [("id", pa.int64()), ("label", pa.int64()), ("centre", doubles), ("radius", pa.float64()), ("weight", pa.int64()), ("parts", longs)]
    )
    merge = lambda batches: (pa.RecordBatch.from_pandas(rows, schema=schema, preserve_index=False) for rows in _merged(batches, reach))
    seed = 0
    while True:
        merged = materialize(_in_random_order(nodes, seed).mapInArrow(merge, f"{NODE}, parts array<long>"))
        moved = merged.select(F.explode("parts").alias("ball"), F.col("id").alias("into")).where("ball <> into")
        member = member.join(moved, "ball", "left").select("vec_id", F.coalesce("into", "ball").alias("ball"))
        left, gone = merged.agg(F.count("*"), F.coalesce(F.sum(F.greatest(F.size("parts") - 1, F.lit(0))), F.lit(0))).first()
        nodes, seed = merged.drop("parts"), seed + 1
        if gone <= left / 100:
            return nodes, materialize(member)


def _might_link(near: Column | np.ndarray, radii: Column | np.ndarray, reach: float):
    """Whether members of two balls may link, by the cosine between the sketches of their centres."""
    widest = reach + radii
    if isinstance(near, np.ndarray):
        return near >= np.cos(np.minimum(widest, math.pi)) - SKETCH_SLACK
    return near >= F.cos(F.least(widest, F.lit(math.pi))) - SKETCH_SLACK


def _nearest(near: np.ndarray, radii: np.ndarray, reach: float, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the nodes that might link, and of each row's nearest others above its ``least``."""
    np.fill_diagonal(near, -2)
    links = _might_link(near, radii[:, None] + radii, reach)
    np.fill_diagonal(links, False)
    others = np.where(links, -2, near)
    if others.shape[1] > NEIGHBOURS:
        edge = np.partition(others, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        others = np.where(others >= edge[:, None], others, -2)
    return np.nonzero(links | (others > np.maximum(least, -1.5)[:, None]))


def _first_lists(nodes: DataFrame, seeds: range, reach: float) -> DataFrame:
    """Each node with its nearest ones among those beside it in some random orders."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for node, centres in _side_by_side(batches):
            near = centres @ centres.T
            a, b = _nearest(near, node["radius"], reach, np.full(len(near), -2.0))
            yield pa.RecordBatch.from_arrays([pa.array(node["id"][a]), pa.array(node["id"][b]), pa.array(near[a, b])], ["a", "b", "near"])

    lists = [_in_random_order(nodes, 1000 + seed).mapInArrow(compare, PAIR) for seed in seeds]
    found = lists[0]
    for more in lists[1:]:
        found = found.union(more)
    return found


def _trimmed(pairs: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """Lists of every neighbour that might link and the nearest others; ``least`` is the cosine that a newcomer must beat."""
    radius = lambda side: nodes.where("radius > 0").select(F.col("id").alias(side), F.col("radius").alias(f"radius_{side}"))
    single = pairs.groupBy("a", "b").agg(F.max("near").alias("near"))
    wide = single.join(radius("a"), "a", "left").join(radius("b"), "b", "left")
    radii = F.coalesce("radius_a", F.lit(0.0)) + F.coalesce("radius_b", F.lit(0.0))
    linked = wide.select("a", "b", "near", _might_link(F.col("near"), radii, reach).alias("links"))
    nearest = Window.partitionBy("a", "links").orderBy(F.desc("near"), "b")
    ranked = linked.withColumn("rank", F.row_number().over(nearest)).where(F.col("links") | (F.col("rank") <= NEIGHBOURS))
    return ranked.select("a", "b", "near", "links", "rank")


def _joined_neighbours(lists: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """Pairs of nodes that share a neighbour and are nearer than what their lists hold."""
    least = lists.where(~F.col("links") & (F.col("rank") == NEIGHBOURS)).select(F.col("a").alias("id"), F.col("near").alias("least"))
    sketch = nodes.select("id", "radius", _sketch("centre").alias("sketch")).join(least, "id", "left").fillna(-2.0, ["least"])
    around = lists.select(F.col("a").alias("middle"), F.col("b").alias("id")).union(lists.select("b", "a")).distinct()
    # A node with very many neighbours is dealt into parts at random.
    crowded = around.groupBy("middle").count().where(F.col("count") > JOINED).select("middle", F.ceil(F.col("count") / JOINED).alias("parts"))
    dealt = around.join(crowded, "middle", "left").withColumn("part", F.pmod(F.xxhash64("id", "middle"), F.coalesce("parts", F.lit(1))))
    met = dealt.drop("parts").join(sketch, "id").repartition("middle", "part").sortWithinPartitions("middle", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            middle, part, ids, radius, floor = (
                batch.column(name).to_numpy(zero_copy_only=False) for name in ("middle", "part", "id", "radius", "least")
            )
            if not len(ids):
                continue
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.int8).reshape(len(ids), -1).astype(np.float32)
            sketches /= np.linalg.norm(sketches, axis=1, keepdims=True)
            cuts = [0, *np.flatnonzero((middle[1:] != middle[:-1]) | (part[1:] != part[:-1])) + 1, len(ids)]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                near = sketches[start:end] @ sketches[start:end].T
                a, b = _nearest(near, radius[start:end], reach, floor[start:end] + 1e-6)
                found.append((ids[start:end][a], ids[start:end][b], near[a, b].astype(np.float64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["a", "b", "near"])

    return met.mapInArrow(compare, PAIR)


@F.pandas_udf(BinaryType())
def _sketch(centres: pd.Series) -> pd.Series:
    """One byte for each component, scaled to the greatest one."""
    matrix = np.stack(centres)
    return pd.Series([row.tobytes() for row in np.rint(matrix / np.abs(matrix).max(axis=1, keepdims=True) * 127).astype(np.int8)])


def _audit(nodes: DataFrame, lists: DataFrame, reach: float) -> tuple[float, DataFrame]:
    """The share of the links of a random sample of nodes that the lists hold, and the ones they miss."""
    count = max(1, nodes.count())
    drawn = nodes.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1_000_000)) < 1_000_000 * min(1.0, AUDITED / count))
    rows = drawn.select("id", "label", "centre", "radius").toPandas()
    if rows.empty:
        return 1.0, lists.select("a", "b", "near").limit(0)
    shared = nodes.sparkSession.sparkContext.broadcast(
        {label: (part["id"].to_numpy(), np.stack(part["centre"]), part["radius"].to_numpy()) for label, part in rows.groupby("label")}
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, centres in _side_by_side(batches):
            ids, asked, radius = shared.value.get(node["label"][0], (np.empty(0, np.int64), centres[:0], np.empty(0)))
            near = asked @ centres.T
            links = near >= np.cos(np.minimum(reach + radius[:, None] + node["radius"], math.pi))
            a, b = np.nonzero(links & (ids[:, None] != node["id"]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(node["id"][b]), pa.array(near[a, b])], ["a", "b", "near"])

    true = materialize(nodes.mapInArrow(compare, PAIR))
    missed = true.join(lists.where("links").select("a", "b"), ["a", "b"], "left_anti")
    return 1 - missed.count() / max(1, true.count()), missed


def neighbour_graph(nodes: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b), a < b, of nodes that might link: NN-descent until no more turn up and the audit is content."""
    counted = lambda lists: lists.where("links").count()
    orders = range(ORDERS)
    lists = materialize(_trimmed(_first_lists(nodes, orders, reach), nodes, reach))
    known = counted(lists)
    while True:
        pairs = lists.select("a", "b", "near").union(_joined_neighbours(lists, nodes, reach))
        lists = materialize(_trimmed(pairs, nodes, reach))
        before, known = known, counted(lists)
        if known > before * 1.001:
            continue
        recall, missed = _audit(nodes, lists, reach)
        log.info("%d of the links between nodes are known, by an audit %.3f of all", known, recall)
        if recall >= RECALL:
            found = lists.where("links").select("a", "b").union(missed.select("a", "b"))
            return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        orders = range(orders.stop, orders.stop + ORDERS)
        more = _first_lists(nodes, orders, reach).union(missed)
        lists = materialize(_trimmed(lists.select("a", "b", "near").union(more), nodes, reach))


def _member_links(pairs: DataFrame, nodes: DataFrame, member: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, a, b, links): links that members of two balls have with the other ball, found by comparing all of them in blocks."""
    weight = lambda side: nodes.select(F.col("id").alias(side), F.ceil(F.col("weight") / BLOCK_MEMBERS).cast("int").alias(f"parts_{side}"))
    pairs = pairs.join(weight("a"), "a").join(weight("b"), "b")
    held = member.join(vectors, "vec_id").select("vec_id", "ball", "embedding")
    part = lambda side: F.pmod(F.xxhash64("vec_id"), F.col(f"parts_{side}")).cast("int")
    every = lambda side: F.explode(F.sequence(F.lit(0), F.col(f"parts_{side}") - 1))
    row = ["a", "b", "vec_id", "embedding"]
    left = pairs.join(held, F.col("a") == F.col("ball")).select(*row, F.lit(True).alias("left"), part("a").alias("i"), every("b").alias("j"))
    right = pairs.join(held, F.col("b") == F.col("ball")).select(*row, F.lit(False).alias("left"), every("a").alias("i"), part("b").alias("j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left = block["left"].to_numpy(bool)
        if left.all() or not left.any():
            return pd.DataFrame(columns=["vec_id", "a", "b", "links"])
        vectors = np.stack(block["embedding"])
        links = vectors[left] @ vectors[~left].T >= threshold
        found = pd.concat([block[left].assign(links=links.sum(axis=1)), block[~left].assign(links=links.sum(axis=0))])
        return found.loc[found["links"] > 0, ["vec_id", "a", "b", "links"]]

    return left.union(right).groupBy("a", "b", "i", "j").applyInPandas(compare, "vec_id long, a long, b long, links long")


def near_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """For each vector the number of others it links with, the least id it reaches by links, and whether that is its own."""
    reach = math.acos(threshold)
    usable = usable_vectors(rows).where(F.exists("embedding", lambda x: x != 0)).withColumn("label", F.col("label").cast("long"))
    vectors = materialize(usable.withColumn("embedding", _as_unit("embedding")))
    nodes, member = _balls(vectors, reach)

    side = lambda name: nodes.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("centre", "radius", "weight")))
    between = neighbour_graph(nodes, reach).join(side("a"), "a").join(side("b"), "b")
    judged = between.select("a", "b", "weight_a", "weight_b", (F.col("radius_a") + F.col("radius_b")).alias("radii"), _angle_between("centre_a", "centre_b").alias("angle"))
    judged = materialize(judged.where(F.col("angle") - F.col("radii") <= reach + ANGLE_SLACK))
    is_sure = F.col("angle") + F.col("radii") <= reach - ANGLE_SLACK
    sure = judged.where(is_sure)
    compared = materialize(_member_links(judged.where(~is_sure).select("a", "b"), nodes, member, vectors, threshold))

    outside = sure.select(F.col("a").alias("ball"), F.col("weight_b").alias("links")).union(sure.select("b", "weight_a"))
    inside = nodes.select(F.col("id").alias("ball"), (F.col("weight") - 1).alias("links"))
    by_ball = inside.union(outside).groupBy("ball").agg(F.sum("links").alias("ball_links"))
    by_vector = compared.groupBy("vec_id").agg(F.sum("links").alias("own_links"))
    component = connected_components(sure.select("a", "b").union(compared.select("a", "b"))).toDF("ball", "component_id")
    placed = member.join(by_ball, "ball").join(component, "ball", "left").join(by_vector, "vec_id", "left")
    placed = placed.select(
        "vec_id", (F.col("ball_links") + F.coalesce("own_links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "ball").alias("component_id")
    )
    return (
        rows.select("vec_id").distinct()
        .join(placed, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _as_unit(vectors: pd.Series) -> pd.Series:
    return pd.Series(list(_unit(np.stack(vectors)))) if len(vectors) else vectors


@F.pandas_udf(DoubleType())
def _angle_between(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_angle((np.stack(a) * np.stack(b)).sum(axis=1))) if len(a) else pd.Series([], dtype=float)
