"""Hard negatives: rows of another class that are almost as similar to an anchor as its positives.

Similarity is the inner product. One more component gives all vectors of a block one length, after which
the most similar vectors are the nearest ones, and a cover tree finds them: each node holds the rows within a
radius of its centre, and so bounds the products of all of them. Nodes are visited best bound first,
for many anchors together; a node is skipped for those anchors whose window of wanted products lies outside
its bounds or that have found better rows already. Leaves are compared exactly, in whole numbers.

Rows are indexed in blocks, each with its own tree, and anchors are asked in blocks, so a task holds one
block of either kind, whatever the size of the table or of a class.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import saved
from tessera.llm.vectors import is_finite, matrix, whole_numbers
from tessera.operators.ranking import top_k_per_group

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
#: Rows that a node compares exactly instead of making children of them.
_LEAF_ROWS = 32
_NONE = np.iinfo(np.int64).min


@dataclass
class CoverTree:
    """Rows in the order of the tree, and its nodes, parents first.

    Node i compares the rows from ``first[i]`` to ``last[i]`` itself; all rows below it lie within ``radius[i]`` of
    ``centre[i]``. ``rank`` orders the ids of the rows.
    """
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    rank: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    parent: np.ndarray
    length: float


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the number of a centre within ``radius``; centres are farther than that from each other."""
    centre = np.full(len(points), -1)
    rest = np.arange(len(points))
    squares = (points * points).sum(1)
    while len(rest):
        some = rest[:64]
        near = squares[rest][:, None] + squares[some] - 2 * points[rest] @ points[some].T <= radius * radius
        free = np.ones(len(some), bool)
        for i in range(len(some)):
            near[i, i] = True
            if free[i]:
                free[i + 1:] &= ~near[i + 1:len(some), i]
        near[:, ~free] = False
        held = near.any(1)
        centre[rest[held]] = some[near[held].argmax(1)]
        rest = rest[~held]
    return centre


def cover_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A tree over one block of rows. Each level halves the radius; children of a few rows stay with their parent."""
    squares = (vectors.astype(float) ** 2).sum(1)
    length = float(squares.max())
    points = np.c_[vectors, np.sqrt(length - squares)]
    order, nodes = [], []
    at, waiting = 0, [(np.arange(len(ids)), 0, -1)]
    while waiting:
        rows, centre, parent = waiting.pop(0)
        radius = float(np.sqrt(((points[rows] - points[centre]) ** 2).sum(1).max()))
        own = [rows]
        if len(rows) > _LEAF_ROWS and radius > 1e-3:
            owner = _cover(points[rows], radius / 2)
            by_owner = np.argsort(owner, kind="stable")
            centres, starts = np.unique(owner[by_owner], return_index=True)
            own = []
            for c, part in zip(centres, np.split(by_owner, starts[1:]), strict=True):
                if len(part) > _LEAF_ROWS:
                    waiting.append((rows[part], rows[c], len(nodes)))
                else:
                    own.append(rows[part])
        own = np.concatenate(own) if own else np.zeros(0, int)
        order.append(own)
        nodes.append((centre, radius, at, at + len(own), parent))
        at += len(own)
    centre, radius, first, last, parent = map(np.array, zip(*nodes, strict=True))
    order = np.concatenate(order)
    rank = np.argsort(np.argsort(ids[order], kind="stable"))
    return CoverTree(ids[order], labels[order], vectors[order], rank, points[centre], radius, first, last, parent, length)


@dataclass
class Anchors:
    """A block of questions: the best rows with the same label, or with another one and a product from ``low`` to ``high``.

    ``window`` tells questions of one anchor apart.
    """
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    window: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search(tree: CoverTree, anchors: Anchors, same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor number, row number and product of the up to ``k`` best rows in a tree for each anchor, its own id left out."""
    rows = len(tree.ids)
    queries = anchors.vectors.astype(float)
    squares = (queries ** 2).sum(1)
    children = [np.flatnonzero(tree.parent == i) for i in range(len(tree.parent))]
    by_rank = np.argsort(tree.rank)
    firsts = {}  # The first question of each anchor stands for all of them.
    first_of = np.array([firsts.setdefault((i, label, vector.tobytes()), n) for n, (i, label, vector) in enumerate(
        zip(anchors.ids, anchors.labels, anchors.vectors, strict=True))], int)
    # A row's key is its product, then its place by id from behind, so the greatest keys are the answer.
    best = np.full((len(queries), k), _NONE)

    def bounds(nodes: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product of each anchor with any row of each node, a little too wide."""
        centre = tree.centre[nodes]
        distance = np.sqrt(np.maximum(0, squares[who][:, None] + tree.length - 2 * queries[who] @ centre[:, :-1].T))
        total, slack = squares[who][:, None] + tree.length, 1e-6 * (1 + squares[who][:, None] + tree.length)
        return ((total - (distance + tree.radius[nodes]) ** 2) / 2 - slack,
                (total - np.maximum(0, distance - tree.radius[nodes]) ** 2) / 2 + slack)

    waiting = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
    while waiting:
        _, node, who, most = heappop(waiting)
        useful = (np.minimum(most, anchors.high[who]) + 1) * rows > best[who].min(1)
        who = who[useful]
        if not len(who):
            continue
        first, last = tree.first[node], tree.last[node]
        if last > first:
            # Questions of one anchor share its products, sorted once; each takes the k keys that end at its window's top.
            some, place = np.unique(first_of[who], return_inverse=True)
            product = (queries[some] @ tree.vectors[first:last].T.astype(float)).astype(np.int64)
            wanted = (anchors.labels[some][:, None] == tree.labels[first:last]) == same
            wanted &= anchors.ids[some][:, None] != tree.ids[first:last]
            keys = np.full((len(some), k + last - first), _NONE)
            np.copyto(keys[:, k:], product * rows + (rows - 1 - tree.rank[first:last]), where=wanted)
            keys.sort(axis=1)
            ends = np.array([np.searchsorted(keys[i], top) for i, top in zip(place, (anchors.high[who] + 1) * rows, strict=True)])
            found = keys[place[:, None], ends[:, None] - np.arange(1, k + 1)]
            found[found < anchors.low[who][:, None] * rows] = _NONE
            best[who] = np.partition(np.c_[best[who], found], -k, axis=1)[:, -k:]
        below = children[node]
        if len(below):
            least, most = bounds(below, who)
            open_ = (most >= anchors.low[who][:, None]) & (least <= anchors.high[who][:, None])
            for i, child in enumerate(below):
                if (at := np.flatnonzero(open_[:, i])).size:
                    heappush(waiting, (-float(most[at, i].max()), int(child), who[at], most[at, i]))
    anchor, place = np.nonzero(best != _NONE)
    keys = best[anchor, place]
    return anchor, by_rank[rows - 1 - keys % rows], keys // rows


def _packed(block: CoverTree | Anchors) -> bytes:
    out = io.BytesIO()
    np.savez(out, **asdict(block))
    return out.getvalue()


def _unpacked(kind: type, data: bytes):
    with np.load(io.BytesIO(data)) as arrays:
        return kind(**{name: arrays[name] for name in arrays})


def _blocks(size: int, columns: list[str], make):
    """Task function: pack the rows of a partition in blocks of ``size``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def packed(rows: pa.Table) -> pa.RecordBatch:
            values = [rows[c].combine_chunks() for c in columns]
            block = make(*(matrix(v) if pa.types.is_list(v.type) else v.to_numpy(zero_copy_only=False) for v in values))
            return pa.RecordBatch.from_arrays([pa.array([_packed(block)], pa.binary())], ["block"])

        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= size:
                rows = pa.Table.from_batches(held)
                for i in range(0, n - n % size, size):
                    yield packed(rows.slice(i, size))
                held, n = rows.slice(n - n % size).to_batches(), n % size
        if n:
            yield packed(pa.Table.from_batches(held))
    return scan


def _answer(same: bool, k: int):
    """Task function: search pairs of a block of rows and a block of anchors."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, asked in zip(batch.column("rows"), batch.column("anchors"), strict=True):
                tree, anchors = _unpacked(CoverTree, rows.as_py()), _unpacked(Anchors, asked.as_py())
                anchor, row, product = search(tree, anchors, same, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in (anchors.ids[anchor], anchors.window[anchor], tree.ids[row], product)],
                    ["anchor_id", "window", "found_id", "score"])
    return scan


def _ask(index: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of the whole index for each anchor and each of its ``windows``."""
    parts = -(-(anchors.agg(F.sum(F.size("windows"))).first()[0] or 0) // BLOCK_ANCHORS)
    columns = ["id", "label", "vector", "window", "low", "high"]
    # Anchors are dealt out with all their windows, so that a block multiplies each vector once.
    asked = saved(anchors.repartition(max(1, parts)).select("id", "label", "vector", F.inline("windows")).mapInArrow(
        _blocks(BLOCK_ANCHORS, columns, Anchors), "block binary"), "anchor-blocks")
    # Every block of rows meets every block of the given anchors; rows are never paired one by one.
    pairs = index.select(F.col("block").alias("rows")).crossJoin(asked.select(F.col("block").alias("anchors")))
    found = pairs.mapInArrow(_answer(same, k), "anchor_id bigint, window bigint, found_id bigint, score bigint")
    return top_k_per_group(found, ["anchor_id", "window"], [F.desc("score"), F.asc("found_id")], k)


def hard_negatives(rows: DataFrame, is_anchor: Column, vector_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Per anchor and positive, the best rows of other classes that score ``least`` to ``most`` percent of the positive.

    Anchors are the rows where ``is_anchor`` holds. Positives are an anchor's ``positives`` best other rows with its
    label. Scores are inner products of the vectors with all components times ``scale`` rounded down; ties go to smaller
    ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; an anchor without positives, or a positive without negatives, has no row.

    Rows whose label or id is NULL, or whose vector is NULL, empty or holds NULL, infinite or undefined components, take no
    part. Ids are whole numbers; of rows that repeat an id, the one with the greatest label and vector counts. Vectors
    must have one length. Other columns are ignored.
    """
    used = rows.where(is_finite(vector) & F.col(label).isNotNull() & F.col(vector_id).isNotNull()).select(
        F.col(vector_id).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), whole_numbers(vector, scale).alias("vector"),
        F.struct(label, vector).alias("order"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    one = saved(used.groupBy("id").agg(F.max_by(F.struct("label", "vector", "anchor"), "order").alias("r")).select("id", "r.*"), "vectors")
    index = saved(one.mapInArrow(_blocks(BLOCK_ROWS, ["id", "label", "vector"], cover_tree), "block binary"), "vector-trees")

    anchors, widest = one.where("anchor"), 1 << 50
    every = anchors.withColumn("windows", F.array(F.struct(
        F.lit(0).cast("bigint").alias("window"), F.lit(-widest).alias("low"), F.lit(widest).alias("high"))))
    found = saved(_ask(index, every, True, positives).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Positives with one score share a window.
    score = F.col("positive_score")
    windows = found.select(F.col("anchor_id").alias("id"), score.alias("window"), F.ceil(score * least / 100).alias("low"),
                           F.floor(score * most / 100).alias("high")).where("low <= high").groupBy("id").agg(F.collect_set(F.struct("window", "low", "high")).alias("windows"))
    close = _ask(index, anchors.join(windows, "id"), False, negatives).withColumnRenamed("window", "positive_score")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.join(close, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.row_number().over(order).alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
