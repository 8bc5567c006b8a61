"""Near-duplicate embeddings by search in a robustly pruned neighbour graph.

Vectors are dealt to the shards of their nearest cluster centres, several each. Every shard builds a graph that
joins each vector to near ones in different directions, and the adjacency lists of all shards are united. A search
for a vector walks greedily from its shard's medoid to the vector's place and then spreads through everything
within range. Found pairs are verified in double precision, and recall is audited against brute force. Where shards
can't reach the recall, as in very large groups of near vectors, all vectors are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.graph import components
from sparkwright.llm.near_dedup import _groups
from sparkwright.llm.tables import stored

RANGE = 0.9
#: Vectors that centres are fitted to, about, and vectors for each centre. All vectors are indexed.
CENTRE_SAMPLE, SHARD_VECTORS = 20_000, 1000
#: Shards that hold each vector; the next is tried if the audit finds less than LEAST_RECALL.
OVERLAPS, LEAST_RECALL, AUDITED = (4, 8, 16), 0.98, 200
#: Numbers in each of the two blocks of vectors that a task compares in full.
BLOCK_NUMBERS = 1 << 21
#: Neighbours that a node keeps, of the nearest CANDIDATES; one is left out if a kept one is nearer to it by SLACK.
DEGREE, CANDIDATES, SLACK = 24, 64, 1.2
#: Pairs of vectors that a search looks at together.
PAIRS_HELD = 1 << 18
#: Greedy steps before a search gives up its way to the vector itself.
STEPS = 60

_FOUND = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType()), T.StructField("to", T.LongType())])


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # keeps squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def centres(sample: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    found = sample[np.random.default_rng(0).choice(len(sample), min(k, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(sample[i : i + 4096] @ found.T).argmax(1) for i in range(0, len(sample), 4096)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 0, sums / np.maximum(size, 1e-12), found)
    return found


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours of each vector, -1 where it has fewer than DEGREE: near ones that no nearer neighbour stands for."""
    n, graph = len(x), np.full((len(x), DEGREE), -1, np.int32)
    width = min(CANDIDATES, n - 1)
    for a in range(0, n if width else 0, 128):
        near = x[a : a + 128] @ x.T
        rows = np.arange(len(near))
        near[rows, a + rows] = -9
        top = np.argpartition(-near, width - 1, axis=1)[:, :width]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1)
        away = 1 - np.take_along_axis(near, top, 1)
        between = 1 - x[top] @ x[top].transpose(0, 2, 1)
        alive = np.ones(top.shape, bool)
        for slot in range(DEGREE):
            pick = alive.argmax(1)
            some = alive[rows, pick]
            graph[a + rows[some], slot] = top[rows, pick][some]
            alive &= ~((SLACK * between[rows, pick] <= away) & some[:, None])
            alive[rows, pick] = False
    return graph


def range_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``queries``, node) within RANGE that the search meets."""
    near = np.full((len(queries), len(x)), -9.0)  # cosine of the nodes met so far
    open_ = np.zeros(near.shape, bool)

    def meet(q: np.ndarray, node: np.ndarray) -> None:
        q, node = np.repeat(q, graph.shape[1]), graph[node].reshape(-1)
        new = (node >= 0) & (near[q, node] == -9)
        q, node = np.divmod(np.unique(q[new] * len(x) + node[new]), len(x))
        near[q, node] = np.einsum("id,id->i", x[queries[q]], x[node])
        open_[q, node] = True

    medoid = int((x @ x.sum(0)).argmax())
    rows = np.arange(len(queries))
    near[:, medoid], open_[:, medoid] = x[queries] @ x[medoid], True
    for _ in range(STEPS):
        rows = rows[near[rows, queries[rows]] == -9]  # until it has met the vector itself
        best = np.where(open_[rows], near[rows], -9).argmax(1)
        going = open_[rows, best]
        rows, best = rows[going], best[going]
        if not len(rows):
            break
        open_[rows, best] = False
        meet(rows, best)
    lost = np.flatnonzero(near[np.arange(len(queries)), queries] == -9)
    near[lost, queries[lost]], open_[lost, queries[lost]] = 1, True  # a search that lost its way starts at the vector
    while True:
        q, node = np.nonzero(open_ & (near >= RANGE - 0.05))  # a little beyond the range: the way there may lead outside
        if not len(q):
            return np.nonzero(near >= RANGE)
        open_[q, node] = False
        step = max(1, PAIRS_HELD // graph.shape[1])
        for a in range(0, len(q), step):
            meet(q[a : a + step], node[a : a + step])


def united(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the first place of each place's linked group, after linking places ``a`` with places ``b``."""
    while (apart := group[a] != group[b]).any():
        x, y = group[a[apart]], group[b[apart]]
        to = np.arange(len(group))
        np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
        while (to[to] != to).any():
            to = to[to]
        group = to[group]
    return group


def all_links(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """The links of ``shard_links`` by comparing every pair of vectors, each pair of blocks in a task of its own."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches, 0):
            low, high = divmod(part["pair"][0].as_py(), n_blocks)
            part = part.take(pa.array(np.argsort(part["id"].to_numpy(), kind="stable")))
            ids, block, copies = part["id"].to_numpy(), part["block"].to_numpy(), part["copies"].to_numpy().astype(np.float64)
            x = unit_vectors(part["vector"].combine_chunks())
            rows, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
            n, first, y = np.zeros(len(ids)), np.arange(len(ids)), x[others]
            for a in range(0, len(rows), 32):
                some = rows[a : a + 32]
                near = x[some] @ y.T >= RANGE
                if low == high:
                    near[np.arange(len(some)), a + np.arange(len(some))] = False
                else:
                    n[others] += copies[some] @ near
                n[some] += near @ copies[others]
                q, node = np.nonzero(near)
                first = united(first, some[q], others[node])
            told = np.flatnonzero((n > 0) | (low == high))
            yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(n[told].astype(np.int64)), pa.array(ids[first[told]])], _FOUND.names)

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    pairs = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda k: F.least("block", k) * n_blocks + F.greatest("block", k))
    dealt = dealt.select(F.explode(pairs).alias("pair"), "id", "vector", "copies", "block")
    return dealt.repartition(n_blocks * (n_blocks + 1) // 2, "pair").sortWithinPartitions("pair").mapInArrow(compare, _FOUND)


def shard_links(shards: DataFrame, graph: DataFrame, n_shards: int) -> DataFrame:
    """Per shard and vector: how many rows it is linked with, and the first vector of its linked group.

    Two vectors may share several shards; only the first of these counts their link.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 0):
            shard, ids = group["shard"][0].as_py(), group["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            group, ids = group.take(pa.array(order)), ids[order]
            x, copies = unit_vectors(group["vector"].combine_chunks()), group["copies"].to_numpy()
            held = np.array(group["shards"].to_pylist())
            lists = group["neighbours"].combine_chunks()
            owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            to = lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(ids, to), len(ids) - 1)
            owner, at = owner[ids[at] == to], at[ids[at] == to]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            edges = np.full((len(ids), int(place.max(initial=0)) + 1), -1, np.int32)
            edges[owner, place] = at
            n, first = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a in range(0, len(ids), 256):
                q, node = range_search(x, edges, np.arange(a, min(a + 256, len(ids))))
                q, node = q[q + a != node] + a, node[q + a != node]
                for b in range(0, len(q), PAIRS_HELD):
                    some, near = q[b : b + PAIRS_HELD], node[b : b + PAIRS_HELD]
                    shared = np.where((held[some][:, :, None] == held[near][:, None]).any(2), held[some], np.iinfo(np.int32).max).min(1)
                    np.add.at(n, some[shared == shard], copies[near[shared == shard]])
                    first = united(first, some, near)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), pa.array(ids[first])], _FOUND.names)

    neighbours = F.coalesce("neighbours", F.array().cast("array<long>")).alias("neighbours")
    rows = shards.join(graph, "id", "left").select("shard", "id", "vector", "copies", "shards", neighbours)
    return rows.repartition(n_shards, "shard").sortWithinPartitions("shard").mapInArrow(search, _FOUND)


def _dealt(vectors: DataFrame, found: np.ndarray, overlap: int) -> DataFrame:
    """Each vector once for every shard that holds it."""
    kind = T.StructType([*vectors.schema, T.StructField("shards", T.ArrayType(T.IntegerType()))])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = -(unit_vectors(batch.column(1)) @ found.T)
                held = np.argpartition(near, min(overlap, len(found)) - 1, axis=1)[:, :overlap]
                yield batch.append_column("shards", pa.array(list(held.astype(np.int32)), pa.list_(pa.int32())))

    return vectors.mapInArrow(deal, kind).withColumn("shard", F.explode("shards"))


def _graph(shards: DataFrame, n_shards: int) -> DataFrame:
    """The united adjacency lists of all shards, in both directions: (id, neighbours)."""
    kind = T.StructType([T.StructField("id", T.LongType()), T.StructField("near", T.ArrayType(T.LongType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 0):
            ids = group["id"].to_numpy()
            graph = pruned_graph(unit_vectors(group["vector"].combine_chunks()))
            back = [ids[g[g >= 0]] for g in graph]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(back, pa.list_(pa.int64()))], kind.names)

    lists = shards.select("shard", "id", "vector").repartition(n_shards, "shard").sortWithinPartitions("shard").mapInArrow(build, kind)
    there = lists.select("id", F.explode("near").alias("near"))
    both = there.union(there.select("near", "id"))  # else a group of very near vectors can be left but not entered
    return both.groupBy("id").agg(F.collect_set("near").alias("neighbours"))


def _recall(vectors: DataFrame, counted: DataFrame) -> float:
    """Share of a vector's links that were found, on average over all linked vectors; estimated by brute force.

    Vectors with and without found links are sampled apart, AUDITED each, so that rare links are measured too.
    """
    some = F.col("n") > 0
    size = {r["some"]: r["count"] for r in counted.groupBy(some.alias("some")).count().collect()}
    samples = [counted.where(part).join(vectors, "id").orderBy(F.xxhash64("id")).limit(AUDITED) for part in (some, ~some)]
    asked = samples[0].union(samples[1]).toArrow()
    x = unit_vectors(asked["vector"].combine_chunks())
    kind = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                n = ((unit_vectors(batch.column(0)) @ x.T >= RANGE) * batch.column(1).to_numpy()[:, None]).sum(0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n)], kind.names)

    there = {r["at"]: r["n"] for r in vectors.select("vector", "copies").mapInArrow(count, kind).groupBy("at").agg(F.sum("n").alias("n")).collect()}
    found, copies = asked["n"].to_numpy(), asked["copies"].to_numpy()
    wanted = np.array([there[i] for i in range(len(found))]) - copies
    with_links, without = found > 0, found == 0
    met = size.get(True, 0) * float((np.minimum(found, wanted)[with_links] / np.maximum(wanted, 1)[with_links]).mean()) if with_links.any() else 0.0
    missed = size.get(False, 0) * float((wanted[without] > 0).mean()) if without.any() else 0.0
    return met / (size.get(True, 0) + missed) if size.get(True, 0) + missed else 1.0


def vector_links(vectors: DataFrame, size: int) -> DataFrame:
    """Links among distinct ``vectors`` (id, vector, copies) with ``size`` components each, as ``shard_links`` tells them."""
    n = vectors.count()
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(min(1, CENTRE_SAMPLE / n) * (1 << 30))).select("vector").toArrow()
    sample = unit_vectors((sample if len(sample) else vectors.select("vector").limit(1).toArrow())["vector"].combine_chunks())
    found = centres(sample, -(-n // SHARD_VECTORS))
    for overlap in OVERLAPS:
        shards = stored(_dealt(vectors, found, overlap), "shards")
        links = stored(shard_links(shards, stored(_graph(shards, len(found)), "neighbour-graph"), len(found)), "vector-links")
        if overlap >= len(found) or _recall(vectors, links.groupBy("id").agg(F.sum("n").alias("n"))) >= LEAST_RECALL:
            return links
    return stored(all_links(vectors, -(-n * size // BLOCK_NUMBERS)), "vector-links")


def near_vectors(embeddings: DataFrame, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """Link all vectors with a cosine of at least 0.9 and group what is linked, directly or through others.

    Returns per row ``row_id``, n_links (other rows linked directly), component_id (smallest id reachable, itself
    included) and kept (whether the row has that id). Vectors that are null, empty or zero, or hold null or
    non-finite components, are linked with nothing. Vectors of different lengths are never linked; each length that
    occurs has a search of its own. An empty table gives an empty result.
    """
    rows = embeddings.select(F.col(row_id).cast("long").alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fit = rows.where(finite & F.exists("vector", lambda v: v != 0))
    vectors = stored(fit.groupBy("vector").agg(F.min("row").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "vector", "copies"), "vectors")
    unlinked = F.lit(0).cast("long")
    sizes = [r["n"] for r in vectors.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]  # an embedding model has one
    if not sizes:
        return rows.select(F.col("row").alias(row_id), unlinked.alias("n_links"), F.col("row").alias("component_id"), F.lit(True).alias("kept"))
    links = reduce(DataFrame.union, [vector_links(vectors.where(F.size("vector") == n), n) for n in sizes])
    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(links.where("id <> to").select("id", "to"))
    classes = vectors.join(counted, "id").join(groups, "id", "left")
    classes = classes.select("vector", (F.col("n") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return rows.join(classes, "vector", "left").select(
        F.col("row").alias(row_id), F.coalesce("n_links", unlinked).alias("n_links"), F.coalesce("component", "row").alias("component_id"),
        F.col("row").eqNullSafe(F.coalesce("component", "row")).alias("kept"))
