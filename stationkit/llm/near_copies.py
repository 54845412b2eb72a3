"""Groups of near copies, found by SetSketch registers and confirmed on full shingle sets.

Each document is the set of its word shingles. A sketch keeps for every register the smallest
of the exponentially distributed values that the shingles draw, rounded to an exponential
scale; the sketch of a union is the larger of each pair of registers. Documents that agree in
all registers of a band are candidates. Within a cluster of candidates, the joint likelihood of
two sketches rules out pairs that are very unlikely to be similar enough, and the shingle sets
of the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.operators.components import connected_components
from stationkit.llm.text import draws, hash_spans, hash_windows, mix, split_words, text_slices
from stationkit.sizing import broadcast_if_small, written

REGISTERS = 256
BASE = 1.02  # ratio of neighbouring steps of the exponential scale
# Most similar pairs, as a share, that may agree in no band and so are never compared.
MISSED = 1e-6
# A pair is ruled out when another similarity explains its sketches e^16 times better than the
# wanted one does; that happens to a similar pair with a probability below e^-16.
UNLIKELY = 16.0
# Most documents, and most shingles, compared with each other in one task.
CLUSTER_DOCUMENTS = 1000
CLUSTER_SHINGLES = 2_000_000


def band_size(similarity: float) -> int:
    """Registers in a band: the most with which few enough similar pairs agree in none.

    Two sets with similarity s agree in a band of b registers with a probability of at least s^b.
    """
    sizes = [b for b in range(1, REGISTERS + 1) if (1 - similarity ** b) ** (REGISTERS // b) <= MISSED]
    return max(sizes, default=1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, sorted, and each text's first one.

    Words are taken with A-Z in lower case. A text of fewer words than a shingle is one shingle.
    """
    words = split_words(column)
    hashes = words.hashes(lower=True)
    begin, shingle = hash_windows(hashes, size, words.first)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    shingle = np.concatenate([shingle, hash_spans(hashes, words.first[short], words.first[short + 1])])
    document = np.concatenate([np.searchsorted(words.first, begin, side="right") - 1, short])
    order = np.lexsort((shingle, document))
    shingle, document = shingle[order], document[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (document[1:] != document[:-1])
    return shingle[new], np.searchsorted(document[new], np.arange(len(column) + 1))


def sketch(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers [document, register] of each set of shingles.

    A shingle gives every register one value. In round i it draws from the i-th part of the
    distribution for one register, so a set is done as soon as no register is open.
    """
    documents = len(first) - 1
    lowest = np.full(documents * REGISTERS, np.uint64(2**64 - 1))
    base = np.repeat(np.arange(documents) * REGISTERS, np.diff(first))
    register = (shingles & np.uint64(REGISTERS - 1)).astype(np.int64)
    stride = (mix(shingles) & np.uint64(REGISTERS - 1)).astype(np.int64) | 1  # odd: reaches all registers
    shingles = shingles.copy()
    bits = REGISTERS.bit_length() - 1
    for part, step in enumerate(draws(REGISTERS, stream=3)):
        value = (mix(shingles + step) >> np.uint64(bits)) | np.uint64(part << (64 - bits))
        np.minimum.at(lowest, base + register, value)
        if part % 4 == 3:
            open_ = (lowest.reshape(-1, REGISTERS) == np.uint64(2**64 - 1)).any(axis=1)
            left = open_[base // REGISTERS]
            if not left.any():
                break
            base, register, stride, shingles = base[left], register[left], stride[left], shingles[left]
        register = (register + stride) & (REGISTERS - 1)
    share = (lowest.astype(float) + 1) / 2.0**64
    exponential = -np.log1p(-np.minimum(share, 1 - 2.0**-53))
    return np.floor(1 - np.log(exponential) / np.log(BASE)).astype(np.int16).reshape(-1, REGISTERS)


def likely_similar(registers: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, least: float) -> np.ndarray:
    """Pairs [a, b] of sketches that a similarity of `least` or more doesn't explain much worse.

    The likelihood is joint in the numbers of registers where a is larger, b is larger, and both
    are equal, given the sizes of the sets.
    """
    larger = np.zeros((len(registers), len(others)), np.int32)
    smaller = np.zeros_like(larger)
    for a, b in zip(registers.T, others.T):
        larger += a[:, None] > b[None, :]
        smaller += a[:, None] < b[None, :]
    u = sizes[:, None] / (sizes[:, None] + other_sizes[None, :])

    def log_likelihood(similarity: float) -> np.ndarray:
        similarity = np.minimum(similarity, np.minimum(u, 1 - u) / np.maximum(u, 1 - u))
        p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
        above, below = p(u - (1 - u) * similarity), p((1 - u) - u * similarity)
        log = lambda x: np.log(np.maximum(x, 1e-12))
        return larger * log(above) + smaller * log(below) + (REGISTERS - larger - smaller) * log(1 - above - below)

    wanted = log_likelihood(least)
    return ~np.any([log_likelihood(least * x) - wanted > UNLIKELY for x in (0.1, 0.4, 0.6, 0.75, 0.85)], axis=0)


def shared_shingles(sets: list[np.ndarray], at_once: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    all_ = np.concatenate(sets)
    _, which, counts = np.unique(all_, return_inverse=True, return_counts=True)
    common = counts > 1
    number = np.where(common, np.cumsum(common) - 1, -1)[which]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[number >= 0]
    number = number[number >= 0]
    order = np.argsort(number, kind="stable")
    row, number = row[order], number[order]
    shared = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(common.sum()), at_once):
        a, b = np.searchsorted(number, [begin, begin + at_once])
        has = np.zeros((len(sets), at_once), np.float32)
        has[row[a:b], number[a:b] - begin] = 1
        shared += has @ has.T
    return shared


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, first = shingle_sets(part.column("text"), size)
                count = np.diff(first)
                filled = count > 0
                keys = []
                for stream in (4, 5):
                    total = np.append(np.uint64(0), np.cumsum(mix(shingles + draws(1, stream))))
                    keys.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64), mask=~filled))
                registers = sketch(shingles, first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_shingles": count, "key_a": keys[0], "key_b": keys[1],
                    "registers": pa.array([r.tobytes() if f else None for r, f in zip(registers, filled)], pa.binary()),
                })

    return run


def _bands(size: int):
    bands = REGISTERS // size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.int16).reshape(-1, REGISTERS)
            banded = registers[:, : bands * size].reshape(-1, bands, size).astype(np.uint64)
            band = mix((banded * draws(size, stream=6)).sum(axis=2, dtype=np.uint64) + draws(bands, stream=7))
            yield pa.RecordBatch.from_pydict({
                "band": band.reshape(-1).view(np.int64), "doc_id": np.repeat(batch.column("doc_id").to_numpy(), bands),
            })

    return run


def _linker(size: int, percent: int):
    """Links between the documents of one cluster, or of two parts of a large one.

    Returns only as many as connect what belongs together, not every pair.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.int16).reshape(-1, REGISTERS)[order]
        sizes = table["n_shingles"].to_numpy()[order]
        likely = np.triu(likely_similar(registers, sizes, registers, sizes, percent / 100), 1)
        links = []
        if likely.any():
            shingles, first = shingle_sets(pa.concat_arrays(table["text"].chunks), size)
            sets = [shingles[first[i]: first[i + 1]] for i in order]
            shared = shared_shingles(sets)
            union = sizes[:, None] + sizes[None, :] - shared
            links = np.argwhere(likely & (100 * shared >= percent * union))
        leader = list(range(len(ids)))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = leader[leader[i]]
                i = leader[i]
            return i

        out = []
        for a, b in links:
            a, b = sorted((find(a), find(b)))
            if a != b:
                leader[b] = a
                out.append((ids[a], ids[b]))
        columns = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"a": columns[0], "b": columns[1]})

    return run


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of `docs` (doc_id, text) whose shingle sets are similar.

    Two documents are linked when their common shingles of `size` words are at least `percent`
    of all their shingles. Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links. Texts without words (null, empty) have no shingles and are linked with
    nothing. Repeated rows are linked with each other; a row with a
    null doc_id links nothing and gets the component of an equal set, or null.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, key_a long, key_b long, registers binary"
    sketched = written(docs.mapInArrow(_sketches(size), schema), "sketches")
    # Equal sets are one from here on, however many documents have them.
    sets = written(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
        ), "shingle-sets",
    )
    bands = sets.select("doc_id", "registers").mapInArrow(_bands(band_size(percent / 100)), "band long, doc_id long")
    shared = written(bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1"), "bands")
    clusters = connected_components(
        bands.join(broadcast_if_small(shared), "band").select("a", F.col("doc_id").alias("b"))
    ).withColumnRenamed("node", "doc_id")

    # A large cluster is cut into parts, and every two parts are compared in a task of their own.
    members = clusters.join(sets, "doc_id")
    parts = members.groupBy("component").agg(
        F.greatest(F.ceil(2 * F.count("*") / CLUSTER_DOCUMENTS), F.ceil(2 * F.sum("n_shingles") / CLUSTER_SHINGLES)).alias("parts")
    )
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("parts") - 1, F.lit(0)))).alias("other")
    members = written(members.select("doc_id", "component", "n_shingles", "registers", "part", "parts"), "cluster-members")
    texts = docs.join(broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    dealt = texts.join(members, "doc_id").select("*", other).where("parts = 1 or part != other").select(
        "doc_id", "text", "n_shingles", "registers", "component",
        F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
    )
    links = dealt.groupBy("component", "one", "two").applyInArrow(_linker(size, percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "doc_id")

    found = sets.select("key_a", "key_b", "doc_id").join(groups, "doc_id", "left").select(
        "key_a", "key_b", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketched.drop("registers").join(found, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies.

    Keeps all columns of `docs`. Of rows with the same doc_id and text one stays. Rows without an id
    of their own (null, or with another text elsewhere) all do. `options` go to `group_near_copies`.
    """
    groups = group_near_copies(docs, **options)
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text")).distinct()
    reused = texts.groupBy("doc_id").count().where("count > 1")
    gone = groups.where("doc_id != component_id").select("doc_id").distinct().join(reused, "doc_id", "left_anti")
    return docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(
        docs.columns
    ).unionByName(docs.where("doc_id is null"))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, similarity of 0.85 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_copies(docs, size=3, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
