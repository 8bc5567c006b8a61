"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document's minwise tokens are the smallest values of its shingle set under many hash functions; two documents
agree in one with a probability equal to their Jaccard similarity. Every tree deals documents to nodes by the
values of a few chosen tokens, deals large nodes again by further tokens, and compares small nodes exhaustively.
Independent trees make up for similar documents that one tree parts. What the trees find are candidates: groups
of documents in which every similar pair lies. Links are then settled on the full shingle sets inside each group.

Where many documents share a passage, nodes and groups get too large to compare, and dealing them on could part a
similar pair. Their remaining links are found exactly: two similar sets share one of their rarest shingles, so only
documents that share such a shingle are compared, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.graph import components
from sparkwright.llm.tables import stored
from sparkwright.llm.words import mix, scan, shingles

#: Documents are linked if 100 * intersection >= PERCENT * union.
PERCENT = 75
TOKENS = 128
#: Trees, and tokens that choose a document's node on each level. At similarity 0.75 the first level keeps a pair
#: together with probability 0.42 in each tree, and in one of 16 trees at least with 0.9998.
TREES, PATH_TOKENS = 16, 3
#: Further levels for nodes of more documents than SMALL_NODE. Each document goes to one child, so that dense groups
#: don't multiply; pairs that this parts are found by their rarest shingles.
LEVELS, SMALL_NODE = 4, 1000
#: Equal bytes of two sketches from which a pair is a candidate: 3.3 deviations below what similarity 0.75 gives.
SKETCH_MATCHES = 80
#: Documents of a candidate group whose full shingle sets are compared in one task.
BLOCK = 512
#: Set sizes are classed by powers of SIZE_STEP; the closer the sizes, the fewer rare shingles a pair must be looked up by.
SIZE_STEP = 1.05
#: Shingles are counted in this many buckets to tell rare from frequent ones.
BUCKETS = 1 << 16

_FACTORS = np.random.default_rng(75).integers(1, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_CHOSEN = np.random.default_rng(76).permuted(np.tile(np.arange(TOKENS), (TREES, 1)), axis=1)[:, :PATH_TOKENS]

_SKETCH = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
    T.StructField("sketch", T.BinaryType()), T.StructField("nodes", T.ArrayType(T.LongType())),
])
_LINK = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    low = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(low, (values[i : i + 1024, None] * _FACTORS).min(0), out=low)
    return low


def sketches(documents: DataFrame, text: str, row_id: str) -> DataFrame:
    """Per document the size and a digest of its shingle set, one byte of each minwise token, and its node in each tree."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in scan(batch.column(1)):
                rows, sizes, keys, bytes_, nodes = [], [], [], [], []
                for row, found in shingles(words):
                    rows.append(row)
                    sizes.append(len(found))
                    if len(found):
                        low = minwise_tokens(found)
                        digest = np.array([found.sum(), np.bitwise_xor.reduce(found * (found | np.uint64(1)))], np.uint64)
                        path = low[_CHOSEN].astype(np.uint64)
                        node = (path[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ path[:, 1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ path[:, 2]
                        node = node * np.uint64(0x165667B19E3779F9) + np.arange(TREES, dtype=np.uint64)
                        keys.append(digest.tobytes())
                        bytes_.append((low >> np.uint32(24) ^ low >> np.uint32(11)).astype(np.uint8).tobytes())
                        nodes.append(node.view(np.int64))
                    else:
                        keys.append(None), bytes_.append(None), nodes.append(None)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bytes_, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))],
                    _SKETCH.names)

    return documents.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(sketch, _SKETCH)


def _groups(batches: Iterator[pa.RecordBatch], key: int) -> Iterator[pa.Table]:
    """Runs of equal values in column ``key`` of sorted batches; only the current run is held."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def node_candidates(ids: np.ndarray, sketch: np.ndarray) -> list[tuple[int, int]]:
    """Candidate pairs of a node that hold each group of similar documents together, those similar to most others first."""
    n = len(ids)
    if n == 2:
        return [(ids[0], ids[1])] if (sketch[0] == sketch[1]).sum() >= SKETCH_MATCHES else []
    near = np.empty((n, n), bool)
    for i in range(0, n, 32):
        near[i : i + 32] = (sketch[i : i + 32, None] == sketch).sum(-1, dtype=np.uint8) >= SKETCH_MATCHES
    pairs, new = [], np.ones(n, bool)
    for first in np.argsort(-near.sum(1), kind="stable"):
        todo = [first] if new[first] else []
        new[first] = False
        while todo:
            at = todo.pop(0)
            found = np.flatnonzero(near[at] & new)
            new[found] = False
            pairs += [(ids[at], ids[k]) for k in found]
            todo += found.tolist()
    return pairs


def candidates(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b) among documents with different sketches, and the ids of all documents in large nodes.

    ``sketched`` has id, sketch and nodes.
    """
    # A node's documents are counted before any sketch moves: most nodes hold one document.
    nodes = sketched.select("id", F.explode("nodes").alias("node"))
    small, level = [], 0
    while True:
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        nodes = stored(nodes.join(sizes, "node"), "nodes")
        small.append(nodes.where(F.col("n") <= SMALL_NODE).select("id", "node"))
        large = nodes.where(F.col("n") > SMALL_NODE)
        if not level:
            crowded = large.select("id").distinct()
        if level == LEVELS or large.isEmpty():
            break
        level += 1
        # Each child goes on by PATH_TOKENS tokens that its parent's number chooses.
        chosen = lambda k: F.expr(f"substring(sketch, cast(pmod(xxhash64(node, {k}), {TOKENS}) as int) + 1, 1)")
        nodes = large.select("id", "node").join(sketched.select("id", "sketch"), "id")
        nodes = nodes.select("id", F.xxhash64("node", *[chosen(k) for k in range(PATH_TOKENS)]).alias("node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 0):
            sketch = np.frombuffer(b"".join(group.column(2).to_pylist()), np.uint8).reshape(-1, TOKENS)
            if pairs := node_candidates(group.column(1).to_numpy(), sketch):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], _LINK.names)

    members = small[0]
    for more in small[1:]:
        members = members.union(more)
    by_document = members.groupBy("id").agg(F.collect_set("node").alias("in_nodes"))
    dealt = by_document.join(sketched.select("id", "sketch"), "id").select(F.explode("in_nodes").alias("node"), "id", "sketch")
    pairs = dealt.repartition("node").sortWithinPartitions("node").mapInArrow(compare, _LINK)
    if level == LEVELS:  # nodes still large: documents alike in so many tokens make one candidate group
        pairs = pairs.union(large.join(large.groupBy("node").agg(F.min("id").alias("b")), "node").select(F.col("id").alias("a"), "b"))
    return pairs.where("a <> b").distinct(), crowded


def confirmed(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links on full sets that join what ``labels`` keep apart: enough of them to connect all linked documents."""
    root = {}
    group = [root.setdefault(x, x) for x in labels.tolist()]

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links, size = [], np.array([len(s) for s in sets])
    for i in range(len(ids)):
        fits = (np.minimum(size[i], size[:i]) * 100 >= PERCENT * np.maximum(size[i], size[:i])) & (labels[i] != labels[:i])
        for j in np.flatnonzero(fits).tolist():
            if find(group[i]) == find(group[j]):
                continue
            a, b = (sets[i], sets[j]) if size[i] <= size[j] else (sets[j], sets[i])
            both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            if 100 * both >= PERCENT * (len(a) + len(b) - both):
                root[find(group[i])] = find(group[j])
                links.append((int(ids[i]), int(ids[j])))
    return links


def _block_links(dealt: DataFrame, sets: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """Links inside each block; ``dealt``: block, id, label and what ``sets`` reads shingle sets from, blocks together."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 0):
            found = [one for chunk in group.column(3).chunks for one in sets(chunk)]
            if links := confirmed(group.column(1).to_numpy(), group.column(2).to_numpy(), found):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], _LINK.names)

    return dealt.mapInArrow(compare, _LINK)


def _text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in scan(texts):
        for _, found in shingles(words):
            yield found


def _stored_sets(lists: pa.Array) -> Iterator[np.ndarray]:
    values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _texts(documents: DataFrame, text: str, row_id: str) -> DataFrame:
    return documents.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))


def confirmed_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Compare the full shingle sets of the documents in each block; ``members``: id, block, label, turn."""
    blocks = members.groupBy("id").agg(F.collect_set(F.struct("block", "label", "turn")).alias("in_blocks"))
    dealt = texts.join(blocks, "id").select("id", "text", F.inline("in_blocks")).select("block", "id", "label", "text", "turn")
    return _block_links(dealt.repartition("block").sortWithinPartitions("block", "turn", "id").drop("turn"), _text_sets)


def rare_keys(found: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Keys of which any two linked sets share one at least, made from each set's rarest shingles.

    Linked sets of n and m shingles have at least o = PERCENT * (n + m) / (100 + PERCENT) in common. In any order that
    all sets keep, one of these is among the first n - o + 1 of the one and the first m - o + 1 of the other. Each class
    of sizes m has keys of its own. A key's lowest two bits say which side of the pair of classes the set is on.
    """
    n = len(found)
    size_class = lambda size: int(math.log(size) / math.log(SIZE_STEP))
    in_order = found[np.lexsort((found, frequency[found % np.uint64(BUCKETS)]))]
    smallest, own, keys = -(-PERCENT * n // 100), size_class(n), []
    for other in range(size_class(smallest), size_class(100 * n // PERCENT) + 1):
        m = max(smallest, int(SIZE_STEP**other))
        common = -(-PERCENT * (n + m) // (100 + PERCENT))
        classes = np.uint64((min(own, other) << 32) + max(own, other) + 1)
        side = np.uint64(1 + (own > other) - (own < other))
        keys.append(mix(in_order[: max(0, n - common + 1)] ^ mix(np.array([classes]))) & ~np.uint64(3) | side)
    return np.concatenate(keys)


def remaining_links(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Links between different parts, enough to join all parts that have one; ``parts``: id, label (of its part).

    No pair is missed and no task compares more than two blocks of BLOCK documents: a key that more documents share
    is dealt as pairs of blocks. Documents of the one part that is larger than a block are only paired with others.
    """
    sizes = parts.groupBy("label").agg((F.count(F.lit(1)) > BLOCK).alias("big"))
    found = T.StructType([*_LINK.fields, T.StructField("big", T.BooleanType()), T.StructField("found", T.ArrayType(T.LongType()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in scan(batch.column(3)):
                sets = [one.view(np.int64) for _, one in shingles(words)]
                columns = [batch.column(k).slice(at, len(sets)) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.list_(pa.int64()))], found.names)
                at += len(sets)

    sets = texts.join(parts.join(sizes, "label"), "id").select("id", "label", "big", "text").mapInArrow(read, found)
    sets = stored(sets.toDF("id", "label", "big", "found"), "open-sets")
    buckets = sets.select(F.explode("found").alias("one")).groupBy(F.pmod("one", F.lit(BUCKETS)).alias("bucket")).count()
    frequency = np.zeros(BUCKETS)
    for row in buckets.collect():
        frequency[row["bucket"]] = row["count"]
    frequency = np.round(4 * np.log2(frequency + 1)).astype(np.uint8)  # 64 KB, however many documents there are

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [rare_keys(one, frequency).view(np.int64) for one in _stored_sets(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(keys, pa.list_(pa.int64()))], found.names)

    keyed = sets.mapInArrow(look_up, found).toDF("id", "label", "big", "keys").select("id", "label", "big", F.explode("keys").alias("sided"))
    keyed = keyed.select("id", "label", "big", F.expr("sided & -4L").alias("key"), F.expr("sided & 3").alias("side"))
    big_label = F.when(F.col("big"), F.col("label"))
    shared = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("ids_again"),
        (F.min("label") != F.max("label")).alias("parted"),
        (F.min("side") + F.max("side") == 2).alias("both_sides"),
        F.when(F.min(big_label) == F.max(big_label), F.count(big_label)).otherwise(0).alias("n_main"))
    # Similar documents share many keys; keys with the same documents are compared once.
    shared = shared.where("parted and both_sides").groupBy("n", "ids", "ids_again").agg(F.min(F.struct("key", "n_main")).alias("k"))
    blocks = lambda n: F.ceil(n / BLOCK)
    shared = shared.select("k.key", (F.col("k.n_main") > 0).alias("has_main"), blocks(F.col("k.n_main")).alias("main_blocks"), blocks(F.col("n") - F.col("k.n_main")).alias("blocks"))
    dealt = keyed.join(shared, "key").withColumn("main", F.expr("big and has_main"))
    dealt = dealt.withColumn("own", F.expr("pmod(xxhash64(id), if(main, main_blocks, blocks))"))
    dealt = dealt.select("id", F.explode(F.expr("""
        if(main, transform(sequence(0L, blocks - 1), k -> xxhash64(key, 'main', k, own)), concat(
            transform(sequence(0L, blocks - 1), k -> xxhash64(key, 'rest', least(k, own), greatest(k, own))),
            if(has_main, transform(sequence(0L, main_blocks - 1), k -> xxhash64(key, 'main', own, k)), array())))""")).alias("block"))
    dealt = sets.join(dealt.distinct(), "id").select("block", "id", "label", "found")
    return _block_links(dealt.repartition("block").sortWithinPartitions("block", "id"), _stored_sets)


def near_duplicates(documents: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Group documents that are linked, directly or through others, by a similarity of at least 0.75.

    Similarity is the Jaccard index of the sets of 5-word shingles of the whole texts, words being lower-cased (A-Z)
    runs of characters other than white space. A text of one to four words has one shingle; texts without words are
    linked with nothing. Returns per row of the input: ``row_id``, n_shingles, component_id (smallest id reachable,
    itself included) and kept (whether the row has that id). Rows that repeat an id are compared as they stand. An
    empty table gives an empty result.
    """
    sketched = stored(sketches(documents, text, row_id), "sketches")
    # Documents with equal sets, then those with equal sketches, are represented by their smallest id, null last.
    no_id = F.col("id").isNull().alias("no_id")
    classes = sketched.where("set_key is not null").groupBy("n_shingles", "set_key").agg(
        F.min(F.struct(no_id, "id", "sketch", "nodes")).alias("r")).select("n_shingles", "set_key", "r.id", "r.sketch", "r.nodes")
    classes = stored(classes, "set-classes")
    alike = classes.groupBy("sketch").agg(F.min(F.struct(no_id, "id", "nodes")).alias("r"), F.count(F.lit(1)).alias("n"))
    alike = stored(alike.select("sketch", "r.id", "r.nodes", "n"), "sketch-classes")
    same_sketch = classes.select("id", "sketch").join(alike.where("n > 1").select("sketch", F.col("id").alias("b")), "sketch")
    pairs, crowded = candidates(alike)
    pairs = stored(pairs.union(same_sketch.select(F.col("id").alias("a"), "b").where("a <> b")), "candidates")
    groups = stored(components(pairs), "candidate-groups")
    links = stored(_settled(_texts(documents, text, row_id), pairs, groups, crowded), "near-links")
    found = components(links).select(F.col("id").alias("first_id"), "component")
    names = classes.select("n_shingles", "set_key", F.col("id").alias("first_id")).join(found, "first_id", "left")
    names = names.select("n_shingles", "set_key", F.coalesce("component", "first_id").alias("component"))
    rows = sketched.select("id", "n_shingles", "set_key").join(names, ["n_shingles", "set_key"], "left")
    component = F.coalesce("component", "id")
    return rows.select(F.col("id").alias(row_id), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _settled(texts: DataFrame, pairs: DataFrame, groups: DataFrame, crowded: DataFrame) -> DataFrame:
    """The links inside candidate groups, of any size, and among documents in large nodes (``crowded``).

    A group of more than BLOCK documents is dealt into blocks, and the document with most candidate partners joins
    every block. What this leaves in different parts is compared again where rare shingles are shared.
    """
    members = groups.union(groups.select("component", "component").distinct())
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = stored(members.join(sizes, "component"), "group-members")
    block = lambda n: F.xxhash64("component", n)
    own = block(F.pmod(F.xxhash64("id"), F.col("blocks")))
    first = members.select("id", own.alias("block"), F.col("id").alias("label"), F.lit(1).alias("turn"))
    large = members.where("blocks > 1")
    if large.isEmpty() and crowded.isEmpty():
        return confirmed_links(texts, first)
    partners = pairs.select("a").union(pairs.select("b")).groupBy(F.col("a").alias("id")).count()
    hubs = large.join(partners, "id").groupBy("component", "blocks").agg(F.max_by("id", F.struct("count", "id")).alias("id"))
    hubs = stored(hubs, "hubs")
    all_blocks = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), block))
    first = first.join(hubs.select("id"), "id", "anti").union(hubs.select("id", all_blocks.alias("block"), F.col("id").alias("label"), F.lit(0).alias("turn")))
    links = stored(confirmed_links(texts, first), "near-links")
    parts = components(links).withColumnRenamed("component", "part")
    # Groups that became one part are settled, unless trees may have parted their documents from others.
    labelled = members.join(parts, "id", "left").withColumn("label", F.coalesce("part", "id"))
    several = labelled.where("blocks > 1").groupBy("component").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    unsettled = several.select("component").union(members.join(crowded, "id", "semi").select("component")).distinct()
    ids = members.join(unsettled, "component", "semi").select("id").union(crowded).distinct()
    open_parts = stored(ids.join(parts, "id", "left").select("id", F.coalesce("part", "id").alias("label")), "group-parts")
    return links.union(remaining_links(texts, open_parts))
