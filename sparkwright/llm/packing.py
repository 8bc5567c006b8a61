"""Pack the token ids of whole documents into training windows with hardly any padding.

Documents are cut into full windows and a rest shorter than a window. As rests of one length are alike, their
packing is a question of counts: which combinations of lengths fill a window, and how often to use each. The
counts are fitted to the histogram of lengths by non-negative least squares. The histogram has fewer entries than
a window has tokens, so this step is as small for any corpus. What the rounded solution leaves over is packed
greedily, longest first, cut where a window ends.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.tables import ranked, stored
from sparkwright.llm.tokens import WordTokenizer
from sparkwright.llm.words import give_back

WINDOW = 4096
END_ID = 2
#: Second pieces tried for each first piece when three fill a window.
THIRDS = 16
STEPS = 300
#: Documents sent to a Python worker at a time; whole texts are long, and both sides hold a batch of them.
TEXTS_AT_ONCE = 500
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def tokenized(documents: DataFrame, tokenizer: str, text: str = "text", row_id: str = "doc_id", end_id: int = END_ID) -> DataFrame:
    """Ids of each document (little-endian unsigned 32-bit integers), ``end_id`` last; a null text counts as empty.

    ``_row`` numbers the rows, as a document may occur more than once.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            for lo in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(lo, TEXTS_AT_ONCE)
                ids = [encoder.encode(t or "") + end for t in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["_row", row_id, "doc_tokens", "ids"])
        del encoder
        give_back()

    rows = documents.select(F.monotonically_increasing_id().alias("_row"), row_id, F.col(text).cast("string"))
    kind = T.StructType([rows.schema[0], rows.schema[1], T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(encode, kind)


def fillings(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Combinations of one to three lengths that fill a window, of lengths that occur; ``counts[n]``: pieces of length n."""
    window = len(counts) - 1
    there = np.flatnonzero(counts)
    found = {(window,)} if counts[window] else set()
    common = there[np.argsort(-counts[there], kind="stable")][:THIRDS]
    for a in there.tolist():
        if counts[window - a] and window - a >= a:
            found.add((a, window - a))
        near = there[np.searchsorted(there, np.linspace(1, window - a, THIRDS)).clip(max=len(there) - 1)]
        for b in {*near.tolist(), *common.tolist()}:
            if 0 < (c := window - a - b) and counts[c]:
                found.add(tuple(sorted((a, b, c))))
    return sorted(found)


def repeat_counts(counts: np.ndarray, combinations: list[tuple[int, ...]]) -> list[int]:
    """How often to use each combination: the non-negative least-squares fit to ``counts``, rounded to what is there."""
    if not combinations:
        return []
    which = np.repeat(np.arange(len(combinations)), [len(c) for c in combinations])
    length = np.concatenate([np.array(c) for c in combinations])
    x = np.ones(len(combinations))
    wanted = np.bincount(which, counts[length])
    for _ in range(STEPS):  # multiplicative updates keep x non-negative and never raise the squared error
        used = np.bincount(length, x[which], len(counts))
        x *= wanted / np.maximum(np.bincount(which, used[length]), 1e-12)
    left, taken = counts.astype(np.int64).copy(), [0] * len(combinations)
    for round_up in (False, True):
        for k in np.argsort(-x, kind="stable").tolist():
            need = Counter(combinations[k])
            most = min(int(left[n]) // m for n, m in need.items())
            n_times = most if round_up else min(most, int(x[k]))
            taken[k] += n_times
            for n, m in need.items():
                left[n] -= m * n_times
    return taken


@dataclass
class Plan:
    """Where the pieces of each length go. ``slots``: (length, first rank, last rank, first sequence or -1, offset).

    Pieces of the slots with sequence -1 follow each other in one stream, from ``offset`` on; it is cut at every
    window, and its end, which fills no window, at powers of two (``ends``), so that nothing needs padding.
    """

    slots: list[tuple[int, int, int, int, int]]
    stream_sequence: int
    ends: list[int]


def plan(counts: np.ndarray) -> Plan:
    """``counts[n]``: pieces of length n, up to the window's length."""
    window, sequence, used = len(counts) - 1, 0, defaultdict(int)
    slots = []
    combinations = fillings(counts)
    for lengths, times in zip(combinations, repeat_counts(counts, combinations)):
        offset = 0
        for n in lengths if times else ():
            slots.append((n, used[n], used[n] + times - 1, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    stream = 0
    for n in np.flatnonzero(counts)[::-1].tolist():
        if rest := int(counts[n]) - used[n]:
            slots.append((n, used[n], used[n] + rest - 1, -1, stream))
            stream += rest * n
    ends = [stream - stream % window]
    for bit in reversed(range(window.bit_length())):
        if (stream % window) >> bit & 1:
            ends.append(ends[-1] + (1 << bit))
    return Plan(slots, sequence, ends)


def pack(tokens: DataFrame, row_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Place the ids of ``tokens`` (see ``tokenized``) in sequences of at most ``window`` ids.

    Returns one row per piece: ``row_id``, start (ids of its document before it), length, ids, doc_tokens,
    sequence_id and offset (ids before it in its sequence). Each id lies in exactly one piece. A sequence holds
    ``window`` ids or, for the last few, a power of two, so none is padded. Repeated documents are packed each time
    they occur; an empty table gives an empty result.
    """
    spark = tokens.sparkSession
    usual = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(TEXTS_AT_ONCE))
    try:
        tokens = stored(tokens, "token-ids")
    finally:
        spark.conf.set(BATCH_CONF, usual)
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))
    pieces = tokens.where("doc_tokens > 0").select("_row", "doc_tokens", F.explode(starts).alias("start"))
    pieces = pieces.select("_row", "start", F.least(F.lit(window), F.col("doc_tokens") - F.col("start")).cast("int").alias("length"))
    counts = np.zeros(window + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most one row for each length up to the window's
        counts[r["length"]] = r["count"]
    layout = plan(counts)
    # At most a few slots for each combination of lengths, whatever the size of the corpus.
    slots = F.broadcast(spark.createDataFrame(layout.slots, "length int, lo long, hi long, first long, at long"))
    placed = ranked(pieces, "length", ["_row", "start"]).join(slots, "length").where("rank between lo and hi")
    places = placed.select("_row", F.inline(_places(layout, window))).groupBy("_row")
    places = places.agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("_places"))
    return (
        tokens.join(places, "_row")
        .select(row_id, "doc_tokens", "ids", F.inline("_places"))
        .withColumn("ids", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))"))
        .select(row_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    )


def _places(layout: Plan, window: int) -> Column:
    """For a piece with its slot, an array of where its parts go: itself, or what the stream's cuts make of it."""
    length, nth = F.col("length").cast("long"), F.col("rank") - F.col("lo")
    whole = F.array(F.struct(F.col("start"), length.alias("length"), (F.col("first") + nth).alias("sequence_id"), F.col("at").alias("offset")))
    ends, full = F.array(*[F.lit(e).cast("long") for e in layout.ends]), layout.ends[0]
    begin = F.col("at") + nth * length
    next_window = (F.floor(begin / window) + 1) * window
    cuts = F.array_distinct(F.concat(F.filter(F.array(next_window), lambda c: c < full), ends))
    inner = F.filter(cuts, lambda c: (c > begin) & (c < begin + length))
    bounds = F.concat(F.array(begin), inner, F.array(begin + length))

    def part(x: Column, i: Column) -> Column:
        at_end = F.filter(ends, lambda e: e <= x)
        sequence = F.when(x < full, F.floor(x / window)).otherwise(full // window + F.size(at_end) - 1)
        return F.struct(
            (F.col("start") + x - begin).alias("start"), (F.element_at(bounds, i + 2) - x).alias("length"),
            (layout.stream_sequence + sequence).cast("long").alias("sequence_id"),
            F.when(x < full, x % window).otherwise(x - F.array_max(at_end)).alias("offset"),
        )

    parts = F.transform(F.slice(bounds, 1, F.size(bounds) - 1), part)
    return F.when(F.col("first") >= 0, whole).otherwise(parts)
