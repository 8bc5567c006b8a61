"""Exact deduplication of documents by Grace hashing over complete texts."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of different texts that one hash table may hold; beyond them a bucket is split into files.
TABLE_BYTES = 64 << 20
#: Bits of the digest that split a bucket further.
_FANOUT_BITS = 4

Record = tuple[bytes, str, int | None, int]
_RECORD = T.StructType([
    T.StructField("digest", T.BinaryType()), T.StructField("content", T.StringType()),
    T.StructField("keep_id", T.LongType()), T.StructField("group_size", T.LongType()),
])
_GROUP = T.StructType([f for f in _RECORD if f.name != "content"])


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _spilled(file) -> Iterator[Record]:
    file.seek(0)
    try:
        while True:
            yield pickle.load(file)
    except EOFError:
        pass


def merged(records: Iterator[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record for each different text: the smallest id and the number of rows.

    Texts are compared whole, as keys of an open-addressing table. When the table is full, its content and all
    further records are dealt by the next bits of their digests into temporary files, and each file is merged by
    itself in the same way. A repeated text takes no more room, so buckets get smaller until they fit.
    """
    table: dict[str, Record] = {}
    size, files = 0, []
    for record in records:
        digest, content, keep, n = record
        if files:
            pickle.dump(record, files[_bucket(digest, level)], protocol=5)
        elif (had := table.get(content)) is not None:
            table[content] = (digest, had[1], _smaller(had[2], keep), had[3] + n)
        else:
            table[content] = record
            size += len(content)
            if size > table_bytes and len(table) > 1 and level < 32 // _FANOUT_BITS:
                files = [tempfile.TemporaryFile() for _ in range(1 << _FANOUT_BITS)]
                for old in table.values():
                    pickle.dump(old, files[_bucket(old[0], level)], protocol=5)
                table = {}
    yield from table.values()
    for file in files:
        with file:
            yield from merged(_spilled(file), table_bytes, level + 1)


def _bucket(digest: bytes, level: int) -> int:
    return int.from_bytes(digest[:4], "big") >> (32 - _FANOUT_BITS * (level + 1)) & ((1 << _FANOUT_BITS) - 1)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(records: Iterator[Record], names: list[str]) -> Iterator[pa.RecordBatch]:
    kinds = {"digest": pa.binary(), "content": pa.string(), "keep_id": pa.int64(), "group_size": pa.int64()}
    rows, size = [], 0
    for r in records:
        rows.append(dict(zip(kinds, r)))
        size += len(r[1]) if "content" in names else 1000
        if size > 8 << 20:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[n]) for n in names]))
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[n]) for n in names]))


def exact_duplicates(documents: DataFrame, text: str = "text", row_id: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Find documents whose texts are the same but for the length and kind of their white space.

    Returns the input's rows and columns with keep_id (smallest id of the text's rows), group_size (rows with this
    text), kept (the row to keep) and text_sha256 (of the text with each run of white space as one space); input
    columns of these names are replaced. A null text counts as empty. Rows that repeat the smallest id of their
    group are all marked as kept. An empty table gives an empty result.

    Each input split first merges its own copies, so a text that fills a third of the corpus reaches the shuffle
    once per split.
    """
    content = F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = documents.drop("keep_id", "group_size", "kept", "text_sha256")
    records = rows.select(content.alias("content"), F.col(row_id).cast("long").alias("keep_id"))
    records = records.select(F.unhex(F.sha2("content", 256)).alias("digest"), "content", "keep_id", F.lit(1).cast("long").alias("group_size"))

    def merge_split(batches):
        for batch in batches:  # a batch at a time: this only thins out what is shuffled
            yield from _batches(merged(_records([batch]), 1 << 62), _RECORD.names)

    def merge_bucket(batches):
        yield from _batches(merged(_records(batches), table_bytes), _GROUP.names)

    groups = records.mapInArrow(merge_split, _RECORD).repartition("digest").mapInArrow(merge_bucket, _GROUP)
    return (
        rows.withColumn("_digest", F.unhex(F.sha2(content, 256)))
        .join(groups.withColumnRenamed("digest", "_found"), F.col("_digest") == F.col("_found"))
        .withColumn("kept", F.col(row_id).eqNullSafe(F.col("keep_id")))
        .withColumn("text_sha256", F.lower(F.hex("_found")))
        .drop("_digest", "_found")
    )
