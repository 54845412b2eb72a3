"""Exact copies among batches of documents that arrive one after another.

Every batch becomes an immutable snapshot: one digest for each different text, and static binary
fuse filters of about 10 bits a text. The digests of a new batch are screened by the filters of the
earlier snapshots. Only digests that pass are looked up in a snapshot, and only where one is found
are the texts themselves read and compared. Copies within a batch are grouped separately, before anything is looked up.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.text import mix
from stationkit.sizing import broadcast_if_small, written

# Texts that share a filter, on average. A filter is built and asked in one task.
FILTER_KEYS = 1 << 13
# A group of copies is common if it holds more than one in so many rows; fewer groups than this are.
COMMON = 10_000
# Most pairs of suspected copies that are sent to all tasks, at about 100 bytes each.
SENT_PAIRS = 250_000


def _slots(keys: np.ndarray, seed: int, segment: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places in neighbouring segments of a filter for every key, and its fingerprint."""
    hashes = mix(keys ^ np.uint64(seed))
    first = (hashes >> np.uint64(32)) % np.uint64(length // segment - 2)
    inside = mix(hashes + np.uint64(1))
    slots = [(first + np.uint64(i)) * np.uint64(segment) + ((inside >> np.uint64(18 * i)) & np.uint64(segment - 1)) for i in range(3)]
    return np.stack(slots).astype(np.int64), (inside >> np.uint64(56)).astype(np.uint8)


def fuse_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A binary fuse filter of distinct unsigned 64-bit keys: seed, segment length and table.

    A key's fingerprint is the exclusive or of its three places in the table. Keys that are alone
    in a place are taken out until none is left; in the opposite order each sets its own place.
    """
    n = max(len(keys), 2)
    segment = 1 << min(18, int(math.log(n, 3.33) + 2.25))
    wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    length = segment * (max(1, math.ceil(wanted / segment) - 2) + 2)
    for seed in range(1000):
        slots, prints = _slots(keys, seed, segment, length)
        count = np.bincount(slots.ravel(), minlength=length)
        total = np.zeros(length, np.int64)  # numbers of the keys in a place; if there is one, that key
        np.add.at(total, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        taken = []
        alone = np.flatnonzero(count == 1)
        while len(alone):
            chosen, which = np.unique(total[alone], return_index=True)
            taken.append((chosen, alone[which]))
            freed = slots[:, chosen].ravel()
            np.subtract.at(count, freed, 1)
            np.subtract.at(total, freed, np.tile(chosen, 3))
            touched = np.unique(freed)
            alone = touched[count[touched] == 1]
        if sum(len(chosen) for chosen, _ in taken) == len(keys):
            table = np.zeros(length, np.uint8)
            for chosen, own in reversed(taken):
                table[own] = prints[chosen] ^ np.bitwise_xor.reduce(table[slots[:, chosen]], axis=0)
            return seed, segment, table.tobytes()
    raise ValueError("the keys are not distinct")


def may_hold(seed: int, segment: int, table: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in a filter: always true for its own keys, for others 1 in 256."""
    places = np.frombuffer(table, np.uint8)
    slots, prints = _slots(keys, seed, segment, len(places))
    return np.bitwise_xor.reduce(places[slots], axis=0) == prints


@dataclass
class Snapshot:
    """The documents of one batch, its different texts (text_sha256, key, keep_id) and filters of their keys."""

    docs: DataFrame
    texts: DataFrame
    filters: DataFrame
    buckets: int

    def screen(self, texts: DataFrame) -> DataFrame:
        """Those of `texts` (text_sha256, key, keep_id) that a filter lets through."""
        parts = texts.count() // (self.buckets * FILTER_KEYS) + 1  # a filter serves so many tasks
        keys = texts.select("text_sha256", "key", "keep_id", F.pmod("key", F.lit(self.buckets)).alias("bucket"))
        keys = keys.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
        filters = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

        def ask(keys: pa.Table, filters: pa.Table) -> pa.Table:
            passed = np.zeros(len(keys), bool)
            if len(keys) and len(filters):
                seed, segment, table = (filters[c][0].as_py() for c in ("seed", "segment", "table"))
                passed = may_hold(seed, segment, table, keys["key"].to_numpy().view(np.uint64))
            return keys.select(["text_sha256", "keep_id"]).filter(pa.array(passed))

        schema = f"text_sha256 string, keep_id {texts.schema['keep_id'].dataType.simpleString()}"
        return keys.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(ask, schema)

    def find(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Which `texts` of the batch `docs` the snapshot has, byte for byte: text_sha256 and found_id."""
        ours = self.texts.select("text_sha256", F.col("keep_id").alias("found_id"))
        pairs = written(self.screen(texts).join(ours, "text_sha256"), "screened")

        def read(docs: DataFrame, id_column: str) -> DataFrame:
            wanted = broadcast_if_small(pairs.select("text_sha256", "found_id", F.col(id_column).alias("doc_id")), SENT_PAIRS)
            rows = docs.select("doc_id", "text").join(wanted, "doc_id")
            return rows.select("text_sha256", "found_id", one_spaced("text").alias("text"))

        same = read(self.docs, "found_id").join(read(docs, "keep_id"), ["text_sha256", "found_id", "text"])
        return written(same.select("text_sha256", "found_id").distinct(), "found")


def take_snapshot(docs: DataFrame, texts: DataFrame) -> Snapshot:
    """The snapshot of a batch, with a filter for each bucket of its different texts."""
    buckets = texts.count() // FILTER_KEYS + 1

    def build(keys: pa.Table) -> pa.Table:
        seed, segment, table = fuse_filter(np.unique(keys["key"].to_numpy()).view(np.uint64))
        return pa.table({"bucket": keys["bucket"][:1], "seed": [seed], "segment": [segment], "table": pa.array([table], pa.binary())})

    keyed = texts.select("key", F.pmod("key", F.lit(buckets)).alias("bucket"))
    filters = keyed.groupBy("bucket").applyInArrow(build, "bucket long, seed long, segment long, table binary")
    return Snapshot(docs, texts, written(filters, "fuse-filters"), buckets)


def one_spaced(text: str) -> Column:
    """A text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_copies(batches: Sequence[DataFrame]) -> DataFrame:
    """Groups of documents with equal texts over `batches` (doc_id, text) in order of arrival.

    Of equal texts the one with the smallest doc_id in the earliest batch stays. Texts are equal
    if they are identical with every run of white space as one space; null counts as empty. Returns
    a row for every row: doc_id, keep_id (the one that stays), group_size, kept and text_sha256.
    Repeated rows share their verdict. A row without an id goes if its batch has the same text with
    one; texts that a batch has only without ids aren't compared with other batches, and stay.
    Other columns are ignored.
    """
    snapshots: list[Snapshot] = []
    rows = groups = None
    for number, batch in enumerate(batches):
        hashed = written(batch.select("doc_id", F.sha2(one_spaced("text"), 256).alias("text_sha256"), F.lit(number).alias("batch")), "hashed-rows")
        own = hashed.groupBy("text_sha256", "batch").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n_rows"))
        own = written(own.withColumn("key", F.xxhash64("text_sha256")), "texts")
        new = own
        for snapshot in snapshots:
            found = snapshot.find(batch, new)
            new = written(new.join(found, "text_sha256", "left_anti"), "new-texts")
            own = own.join(found, "text_sha256", "left").withColumn("keep_id", F.coalesce("found_id", "keep_id")).drop("found_id")
        if number < len(batches) - 1:
            snapshots.append(take_snapshot(batch, new))
        rows = hashed if rows is None else rows.union(hashed)
        own = own.drop("key")
        groups = own if groups is None else groups.unionByName(own)
    same = Window.partitionBy("text_sha256", "keep_id")  # a row for each batch
    groups = written(groups.withColumn("group_size", F.sum("n_rows").over(same)), "groups")
    return _with_groups(rows, groups).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join the group of every row. Common groups are sent to all tasks, so their rows stay put."""
    common = F.col("n_rows") * COMMON > rows.count()
    keys = ["text_sha256", "batch"]
    groups = groups.withColumn("common", common).drop("n_rows")
    sent = F.broadcast(groups.where("common"))  # fewer than COMMON rows
    spread = rows.join(F.broadcast(groups.where("common").select(*keys)), keys, "left_anti").join(groups.where("not common"), keys)
    return rows.join(sent, keys).unionByName(spread)


def document_copies(spark, data_dir: str) -> DataFrame:
    """Exact copies among all documents: the later half by id is checked against the earlier."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return group_copies([docs.where(early), docs.where(~early)])
