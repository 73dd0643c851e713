"""Near-duplicate vectors by learned binary codes, multi-index tables and a rerank.

Rotations are learned by iterative quantisation on a bounded sample: each
turns the centred vectors so that their signs lose as little as possible.
The signs form a binary code, which is cut into ``TABLES`` pieces of
``PIECE_BITS`` bits.  Vectors that share a piece meet in that piece's table,
those with close codes are candidates, and only candidates fetch the original
vectors, whose cosine decides.

With an angle of a (in half turns) between two vectors, a bit differs with
probability a, so they meet in some table with probability
``1 - (1 - (1 - a) ** PIECE_BITS) ** TABLES``: 0.97 at a cosine of 0.9, 0.999
at 0.95.  A table has ``2 ** PIECE_BITS`` places, so more bits, with more
tables, suit more than about a billion vectors.

Copies of one vector count once with their number.  A place with many vectors
is cut into slices that meet two by two, and linked pairs are only counted,
never written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import checkpointed, stored
from grantlake.llm.components import connected_components

TABLES = 20
PIECE_BITS = 12
SAMPLE = 20_000  # vectors that the rotations are learned on
SLICE = 8_192  # vectors of one place that a task compares with as many others
TILE = 2_048
MOST_CODE_ERRORS = 0.075  # beyond the expected share of differing bits


def learn_rotations(sample: np.ndarray, bits: int, turns: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection to ``bits`` signs) by iterative quantisation of unit vectors.

    A rotation gives at most as many bits as there are dimensions; further
    bits come from rotations that start from another random one.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(0)
    x = sample - centre
    _, directions = np.linalg.eigh(x.T @ x)
    parts: list[np.ndarray] = []
    while (left := bits - sum(p.shape[1] for p in parts)) > 0:
        main = directions[:, ::-1][:, :min(left, sample.shape[1])] if left < sample.shape[1] else directions
        low = x @ main
        rotation = np.linalg.qr(rng.standard_normal((main.shape[1], main.shape[1])))[0]
        for _ in range(turns):
            signs = np.where(low @ rotation >= 0, 1.0, -1.0)
            u, _, v = np.linalg.svd(low.T @ signs)
            rotation = u @ v
        parts.append(main @ rotation)
    return centre, np.concatenate(parts, 1)


def _unit_vectors(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows that hold a usable vector, these vectors with length one)."""
    out, rows = [], []
    sizes = lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)  # a missing component becomes NaN
    ends = np.cumsum(np.maximum(sizes, 0))
    for size in np.unique(sizes[sizes > 0]):
        own = np.flatnonzero(sizes == size)
        x = np.zeros((len(own), max(width, size)))
        x[:, :size] = values[(ends[own] - size)[:, None] + np.arange(size)]
        x = np.where(np.isfinite(x).all(1)[:, None], x, 0)
        x /= np.maximum(np.abs(x).max(1), 1e-300)[:, None]
        length = np.linalg.norm(x, axis=1)
        out.append(x[length > 0, :width] / length[length > 0, None])
        rows.append(own[length > 0])
    return (np.concatenate(rows), np.concatenate(out)) if rows else (np.zeros(0, int), np.zeros((0, width)))


def _read(rows: DataFrame, width: int, centre: np.ndarray, projection: np.ndarray, bits: int) -> DataFrame:
    """(id, node, pieces, vector): ``node`` names the vector's value, NULL if it cannot link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = _unit_vectors(batch.column("vector"), width)
            signs = ((x - centre) @ projection >= 0).reshape(len(x), projection.shape[1] // bits, bits)
            pieces = (signs @ (1 << np.arange(bits))).astype("<u2")
            known = dict(zip(usable.tolist(), range(len(usable))))
            raw = [x[i].tobytes() for i in range(len(x))]
            pick = lambda of: pa.array([of[known[i]] if i in known else None for i in range(batch.num_rows)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pick([hashlib.blake2b(v, digest_size=16).digest() for v in raw]),
                 pick([p.tobytes() for p in pieces]), pick(raw)],
                ["id", "node", "pieces", "vector"],
            )

    return rows.mapInArrow(run, "id long, node binary, pieces binary, vector binary")


def _piece_values(tables: int) -> Column:
    """The numbers in the ``pieces`` of a row, two bytes each, as an array."""
    number = lambda i: F.conv(F.hex(F.substring("pieces", 2 * i + 1, 2)), 16, 10).cast("int")
    return F.array(*[number(i) for i in range(tables)])


PLACE = ["table", "value", "left", "right"]


def _by_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each place in turn, from batches sorted by place."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in PLACE], 1)
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        edges = [0, *starts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if held and tuple(keys[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(keys[a])
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _tiles(place: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row sets that a place compares: one slice within itself, or one with another."""
    part = place.column("part").to_numpy()
    left, right = place.column("left")[0].as_py(), place.column("right")[0].as_py()
    a, b = np.flatnonzero(part == left), np.flatnonzero(part == right)
    for i in range(0, len(a), TILE):
        for j in range(i if left == right else 0, len(b), TILE):
            yield a[i:i + TILE], b[j:j + TILE]


def _candidates(members: DataFrame, most_differing: int, bits: int) -> DataFrame:
    """The ``members`` of places that have a close code beside them there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in _by_place(batches):
            if place.num_rows < 2:
                continue
            pieces = _matrix(place.column("pieces"), "<u2")
            signs = (pieces[:, :, None] >> np.arange(bits, dtype=np.uint16) & 1).reshape(len(pieces), -1) * np.float32(2) - 1
            least = signs.shape[1] - 2 * most_differing
            close = np.zeros(len(pieces), bool)
            for a, b in _tiles(place):
                near = signs[a] @ signs[b].T >= least
                if a[0] == b[0]:
                    np.fill_diagonal(near, False)
                close[a] |= near.any(1)
                close[b] |= near.any(0)
            if close.any():
                yield from place.filter(pa.array(close)).combine_chunks().to_batches()

    return members.mapInArrow(run, members.schema)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> None:
    """Join the groups that the links between rows ``a`` and ``b`` connect."""
    high = len(labels)
    while True:
        low_a = np.minimum(labels[a], np.where(linked, labels[b], high).min(1))
        low_b = np.minimum(labels[b], np.where(linked.T, low_a, high).min(1))
        before = labels.copy()
        for rows, low in ((a, low_a), (b, low_b)):
            np.minimum.at(labels, labels[rows], low)
            np.minimum.at(labels, rows, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        if (before == labels).all():
            return


def _links(members: DataFrame, least: float) -> DataFrame:
    """(node, links, root) per place: vectors linked to ``node`` that no earlier table
    has met it with, and the smallest node of its group there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in _by_place(batches):
            if place.num_rows < 2:
                continue
            x, pieces = _matrix(place.column("vector"), float), _matrix(place.column("pieces"), "<u2")
            copies, table = place.column("copies").to_numpy(), place.column("table")[0].as_py()
            links, labels = np.zeros(len(x), np.int64), np.arange(len(x))
            for a, b in _tiles(place):
                linked = x[a] @ x[b].T >= least
                if a[0] == b[0]:
                    np.fill_diagonal(linked, False)
                for t in range(table if linked.any() else 0):
                    linked &= pieces[a, t][:, None] != pieces[b, t]
                if linked.any():
                    links[a] += linked @ copies[b]
                    if a[0] != b[0]:
                        links[b] += copies[a] @ linked
                    _merge(labels, a, b, linked)
            found = np.flatnonzero(links)
            if len(found):
                node = place.column("node").combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [node.take(pa.array(found)), pa.array(links[found]), node.take(pa.array(labels[found]))], ["node", "links", "root"]
                )

    return members.mapInArrow(run, "node binary, links long, root binary")


def _sorted_places(members: DataFrame) -> DataFrame:
    return members.repartition(*PLACE).sortWithinPartitions(*PLACE, "node")


def near_vectors(
    vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
    tables: int = TABLES, piece_bits: int = PIECE_BITS, sample: int = SAMPLE,
) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    Rows link if the cosine of their vectors is at least ``least``; n_links
    counts the other rows, copies included, and ``component_id`` is the
    smallest id that links lead to, itself included.  Vectors that are
    missing, zero or hold a missing or non-finite component link with
    nothing.  A shorter vector counts as if filled up with zeros.  Repeated
    rows stay repeated and link; rows without an id take the smallest known
    id of their group.  An empty table gives an empty result; other columns
    are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if width <= 0:
        return alone
    drawn = rows.orderBy(F.xxhash64("vector", F.lit(1))).limit(sample).select("vector").toArrow()
    _, unit = _unit_vectors(drawn.column("vector").combine_chunks(), width)
    if not len(unit):
        return alone
    centre, projection = learn_rotations(unit, tables * piece_bits)
    read = stored(_read(rows, width, centre, projection, piece_bits))

    distinct = stored(
        read.filter("node IS NOT NULL").groupBy("node")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"), F.any_value("pieces").alias("pieces"), F.any_value("vector").alias("vector"))
    )
    keyed = distinct.select("node", "copies", "pieces", F.posexplode(_piece_values(tables)).alias("table", "value"))
    # At most tables * 2 ** piece_bits rows, whatever the number of vectors.
    sizes = keyed.groupBy("table", "value").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"), F.count(F.lit(1)).alias("n"))
    placed = keyed.join(F.broadcast(sizes.filter("n > 1")), ["table", "value"])
    part = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    members = (
        placed.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("table", "value", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "node", "copies", "pieces")
    )
    expected = np.arccos(least) / np.pi
    most_differing = int((expected + MOST_CODE_ERRORS) * tables * piece_bits)
    close = stored(_candidates(_sorted_places(members), most_differing, piece_bits))
    found = checkpointed(_links(_sorted_places(close.join(distinct.select("node", "vector"), "node")), least))

    # Each node keeps its smallest root; only the few roots that nodes share are left to connect.
    linked = checkpointed(found.groupBy("node").agg(F.sum("links").alias("links"), F.min("root").alias("near")))
    groups = connected_components(found.select("node", "root").join(linked, "node"), "near", "root").withColumnRenamed("node", "near")
    linked = linked.join(groups, "near", "left").select("node", "links", F.coalesce("component", "near").alias("component"))
    named = distinct.select("node", "copies", "first").join(linked, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "first", F.coalesce("component", "node").alias("component")
    )
    named = checkpointed(named)
    # Stored first: a join splits a large group's rows only if the other side is a plain table.
    smallest = checkpointed(named.groupBy("component").agg(F.min("first").alias("component_id")))
    named = checkpointed(named.join(smallest, "component").select("node", "n_links", "component_id"))
    return read.select("id", "node").join(named, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
