"""Group texts whose word-shingle sets have a Jaccard similarity of at least 3/4.

The join is exact and size-aware. All sets are ordered by one global order,
common shingles last. Two sets that link can differ in few elements, so

* small sets share one of the 2-subsets of their first few elements: all of
  these subsets are enumerated as keys;
* large sets share a pair of elements that are neighbours in both: these pairs
  go into inverted lists, of which each set only needs about half.

The size at which one method takes over is the one with the fewest keys for
the sizes at hand; sets near it use both. Keys of two elements are rarely
shared by chance, so almost everything that meets is similar.

Groups of near copies would meet in all pairs. So the lists only say which sets
met the first set of a list, its pivot. Each pivot is compared with those that met
it, and links join sets into components. Sets that met the same pivot and are
still apart are then compared exactly, block by block, components that have become large
not within themselves. No link that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import slices, stored
from parcelscope.llm.components import components
from parcelscope.llm.shingles import mix, shingle_sets

COMMON_SHARE = 0.002  # of the documents: a shingle in more of them counts as common
LARGEST_SMALL = 64
BLOCK_SHINGLES = 150_000  # of the sets that one task compares with others at a time
BROADCAST_IDS = 1_000_000
_A, _B = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def least_overlap(n: int) -> int:
    """Elements that a set of ``n`` shares at least with any set it links to."""
    return -(-3 * n // 4)


def subset_prefix(n: int) -> int:
    """First elements of which a linked set holds at least two."""
    return min(n, n - least_overlap(n) + 2)


def list_prefix(n: int) -> int:
    """Neighbour pairs (lowest first) of which a linked set holds at least one.

    With o common elements and x others in both sets together, x <= o / 3, at least o - 1 - x pairs stay neighbours in both.
    """
    o = least_overlap(n)
    return min(n - 1, n - o + o // 3 + 1)


def choose_boundary(sizes: dict[int, int]) -> int:
    """The largest size whose subsets are enumerated, such that all sets together need the fewest keys."""
    def keys(boundary: int) -> int:
        small = sum(c * subset_prefix(n) * (subset_prefix(n) - 1) // 2 for n, c in sizes.items() if n <= boundary)
        return small + sum(c * list_prefix(n) for n, c in sizes.items() if 4 * n > 3 * boundary)
    return min(range(3, LARGEST_SMALL), key=keys)


def set_keys(elements: np.ndarray, boundary: int, common: np.ndarray, common_docs: np.ndarray) -> np.ndarray:
    """Keys of a set (ascending hashes): any two linked sets share one."""
    n = len(elements)
    if n < 3:  # only equal sets link
        return np.zeros(0, np.uint64)
    weight = None
    if len(common):
        at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        known = common[at] == elements
        if known.any():
            weight = np.where(known, common_docs[at], 0)
            order = np.lexsort((elements, weight))
            elements, weight = elements[order], weight[order]
    found = []
    if n <= boundary:
        i, j = np.triu_indices(subset_prefix(n), 1)
        found.append(mix(elements[i] * _A + elements[j] * _B))
    if 4 * n > 3 * boundary:
        pairs, p = mix(elements[:-1] * _B + elements[1:] * _A), list_prefix(n)
        if weight is not None:
            pairs = pairs[np.lexsort((pairs, weight[1:]))]
        elif p < len(pairs):
            pairs = np.partition(pairs, p - 1)
        found.append(pairs[:p])
    return np.concatenate(found)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: set size and a 128-bit fingerprint; per slice also the shingles common in it."""
    names = ["doc_id", "n_shingles", "f1", "f2", "common"]
    common_type = pa.list_(pa.struct([("shingle", pa.int64()), ("docs", pa.int64())]))
    for batch in slices(batches, 2500):
        sets = list(shingle_sets(batch.column(1)))
        f1 = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
        f2 = np.array([mix(s ^ _A).sum(dtype=np.uint64) for s in sets], np.uint64)
        shingles, docs = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0, int))
        often = docs >= max(3, COMMON_SHARE * len(sets))
        common = [{"shingle": s, "docs": d} for s, d in zip(shingles[often].view(np.int64).tolist(), docs[often].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), _signed(f1), _signed(f2),
                                          pa.nulls(len(sets), common_type)], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                          pa.array([common], common_type)], names)


def _post(shared, boundary: int):
    """Keys of every distinct set of a partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, docs = shared.value
        seen: set[bytes] = set()
        for batch in slices(batches, 2500):
            keys, ids = [], []
            for doc_id, elements in zip(batch.column(0).to_numpy(zero_copy_only=False), shingle_sets(batch.column(1))):
                mark = mix(elements).sum(dtype=np.uint64).tobytes() + len(elements).to_bytes(4)
                if mark not in seen:
                    seen.add(mark)
                    keys.append(set_keys(elements, boundary, common, docs))
                    ids.append(np.full(len(keys[-1]), doc_id, np.int64))
                if len(keys) >= 500:
                    yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "doc_id"])
                    keys, ids = [], []
            if keys:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "doc_id"])
    return run


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key and id: those whose key occurs again, each with the first id of its key as pivot."""
    key = ids = np.zeros(0, np.int64)
    pivot = None  # of the key that the last batch ended with

    def emit(last: bool):
        nonlocal key, ids, pivot
        if not len(key):
            return None
        fresh = np.append(True, key[1:] != key[:-1])
        run = np.cumsum(fresh) - 1
        first = ids[fresh]
        if pivot is not None and pivot[0] == key[0]:
            first[0] = pivot[1]
        again = ~fresh | np.append(~fresh[1:], False)
        if pivot is not None and pivot[0] == key[0]:
            again[0] = True
        end = len(key) if last else len(key) - 1
        out = again[:end]
        made = pa.RecordBatch.from_arrays([pa.array(ids[:end][out]), pa.array(first[run[:end]][out])], ["doc_id", "pivot"])
        if not last:
            pivot = (key[-1], first[run[-1]]) if end and key[-1] == key[-2] or pivot is not None and pivot[0] == key[-1] else None
            key, ids = key[-1:], ids[-1:]
        return made

    for batch in batches:
        key = np.concatenate([key, batch.column(0).to_numpy()])
        ids = np.concatenate([ids, batch.column(1).to_numpy()])
        if len(key) > 1:
            yield emit(False)
    if len(key):
        yield emit(True)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())], ["doc_id", "elements"])


def _compare(rows: pa.Table) -> pa.Table:
    """Links between the two sides of a group, or within it if it has one side; only as many as join its components."""
    ids, roots, sides = (rows[c].to_numpy() for c in ("doc_id", "root", "side"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in rows["elements"].chunks for x in chunk]
    sizes = np.array([len(x) for x in sets])
    base = np.flatnonzero(sides == 0)
    others = np.flatnonzero(sides == 1) if (sides == 1).any() else base
    elements, owner = np.concatenate([sets[i] for i in base]), np.repeat(base, sizes[base])
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    label, links = roots.copy(), []
    for y in others:
        low, high = np.searchsorted(elements, sets[y]), np.searchsorted(elements, sets[y], "right")
        found = high - low
        low, found = low[found > 0], found[found > 0]
        at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        linked = np.flatnonzero((100 * shared >= 75 * (sizes + sizes[y] - shared)) & (shared > 0) & (label != label[y]))
        for group, first in zip(*np.unique(label[linked], return_index=True)):
            links.append((ids[y], ids[linked[first]]))
            label[label == group] = label[y]
    return pa.Table.from_pylist([{"a": a, "b": b} for a, b in links], pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``groups`` has ``part`` (what is compared together), ``side``, ``id`` and ``root``."""
    rows = groups.join(sets, F.col("id") == F.col("doc_id")).select("part", "side", "doc_id", "root", "elements")
    return stored(rows.groupBy("part").applyInArrow(_compare, "a bigint, b bigint"), "set-links")


def _with_pivots(met: DataFrame) -> DataFrame:
    """Groups of a pivot and a bounded share of the sets that met it."""
    blocks = met.groupBy("pivot").agg(F.ceil(F.sum("n_doc_id") / BLOCK_SHINGLES).alias("blocks"))
    members = met.join(blocks, "pivot").withColumn("part", F.xxhash64("pivot", F.pmod(F.xxhash64("doc_id"), "blocks")))
    return (members.select("part", F.lit(1).alias("side"), F.col("doc_id").alias("id"))
            .unionByName(members.select("part", F.lit(0).alias("side"), F.col("pivot").alias("id")).distinct()).withColumn("root", F.col("id")))


def _among_members(met: DataFrame, roots: DataFrame) -> DataFrame:
    """Groups that bring together all sets that met one pivot and lie in different components."""
    placed = met.join(roots, F.col("doc_id") == F.col("node"), "left").select("pivot", "doc_id", F.col("n_doc_id").alias("n"), F.coalesce("root", "doc_id").alias("root"))
    apart = placed.groupBy("pivot").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("pivot")
    per_root = placed.join(apart, "pivot").groupBy("pivot", "root").agg(F.sum("n").alias("weight"))
    # A component that fills a block of its own is not compared within itself; small ones share blocks.
    large = F.col("weight") >= BLOCK_SHINGLES
    kinds = per_root.withColumn("kind", F.struct(large.alias("large"), F.when(large, F.col("root")).otherwise(F.lit(0)).alias("root")))
    blocks = kinds.groupBy("pivot", "kind").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"))
    members = stored(placed.join(kinds.select("pivot", "root", "kind"), ["pivot", "root"]).join(blocks, ["pivot", "kind"])
                     .select("pivot", F.xxhash64("kind", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("block"), "kind", F.col("doc_id").alias("id"), "root"), "set-apart")
    cells = members.select("pivot", "block", "kind").distinct()
    pairs = (cells.join(cells.select("pivot", F.col("block").alias("other"), F.col("kind").alias("other_kind")), "pivot")
             .where((F.col("block") <= F.col("other")) & ((F.col("kind") != F.col("other_kind")) | ~F.col("kind.large")))
             .select("pivot", "block", "other", F.xxhash64("pivot", "block", "other").alias("part")))
    sides = (pairs.select("pivot", "block", "part", F.lit(0).alias("side"))
             .unionByName(pairs.where("block != other").select("pivot", F.col("other").alias("block"), "part", F.lit(1).alias("side"))))
    return sides.join(members, ["pivot", "block"]).select("part", "side", "id", "root")


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links reach. A null text or one
    without words has no shingles and links with nothing. Ids are whole
    numbers; a row without an id takes no part and keeps a null component.
    Repeated rows are copies of one another. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = stored(docs.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, f1 bigint, f2 bigint, common array<struct<shingle:bigint,docs:bigint>>"), "set-sizes")
    sets = described.where("common IS NULL").drop("common")
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    count = usable.count()
    # At most (shingles per document) / COMMON_SHARE shingles can be that common, however many documents there are.
    common = (described.where("common IS NOT NULL").select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.docs").alias("docs"))
              .where(F.col("docs") >= max(3.0, COMMON_SHARE * count)).toPandas())
    elements, weights = common["shingle"].to_numpy(np.int64).view(np.uint64), common["docs"].to_numpy(np.int64)
    order = np.argsort(elements)
    shared = spark.sparkContext.broadcast((elements[order], weights[order]))
    boundary = choose_boundary({r["n_shingles"]: r["count"] for r in
                                usable.where(F.col("n_shingles").between(3, LARGEST_SMALL)).groupBy("n_shingles").count().collect()})
    # Only sets that repeat are looked up, in a stored table, so that Spark can split the rows of a set with very many copies.
    same = (usable.groupBy("n_shingles", "f1", "f2").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n"))
    first_of = stored(usable.join(stored(same, "set-repeated"), ["n_shingles", "f1", "f2"], "left")
                      .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")).distinct(), "set-copies")

    postings = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_post(shared, boundary), "key bigint, doc_id bigint")
    met = postings.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_meetings, "doc_id bigint, pivot bigint").distinct()
    for column in ("doc_id", "pivot"):  # sets stand for all their copies
        copies = first_of.select(F.col("doc_id").alias(column), F.col("first").alias("__first"), F.col("n_shingles").alias(f"n_{column}"))
        met = met.join(copies, column).drop(column).withColumnRenamed("__first", column)
    met = stored(met.where("doc_id != pivot").distinct(), "set-meetings")

    named = met.select(F.col("doc_id").alias("id")).unionByName(met.select(F.col("pivot").alias("id"))).distinct()
    named = stored(named, "set-named")
    named = F.broadcast(named) if named.count() <= BROADCAST_IDS else named
    sets_of = stored(docs.join(named, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(_pack, "doc_id bigint, elements binary"), "sets")
    links = _links(_with_pivots(met), sets_of)
    links = links.unionByName(_links(_among_members(met, components(links)), sets_of))
    roots = stored(components(links), "set-roots")

    grouped = (first_of.select("doc_id", "first").join(roots, F.col("first") == F.col("node"), "left")
               .select(F.col("doc_id").alias("__id"), F.coalesce("root", "first").alias("component_id")))
    return (sets.join(grouped, F.col("doc_id") == F.col("__id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
