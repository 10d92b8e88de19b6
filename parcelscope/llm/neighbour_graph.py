"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Building: every vector keeps a short list of its nearest vectors so far. A
neighbour of a neighbour is likely a neighbour, so in each round every vector
introduces the members of its list, and vectors that list it, to one another;
whoever gains a nearer neighbour takes it over. Two that have met before aren't
introduced again, so rounds get cheaper, and the last one is that in which few lists change.

Searching: a query holds a pool of the nearest vectors seen and repeatedly
follows the lists of the best ones it hasn't followed yet.

Vectors are handled in blocks of bounded size that hold near ones together, so the
members of a list lie in few blocks. A round is a Spark join
that brings each block the vectors it names, once per block, and NumPy within
the block. No task sees more than its block and the vectors that its lists name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import stored

NEAR = "block int, id bigint, ids array<bigint>, scores array<float>, fresh array<boolean>"
_NEAR = pa.schema([("block", pa.int32()), ("id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float32())), ("fresh", pa.list_(pa.bool_()))])


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows whose vector isn't null, empty or zero and has only finite components."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.select(F.col(id_column).cast("bigint").alias("id"), v.alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _block(node: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(blocks)).cast("int")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and offsets of a list column."""
    chunks = [c for c in column.chunks if len(c)]
    if not chunks:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    lengths = np.concatenate([np.zeros(1, np.int64), *(c.value_lengths().to_numpy(zero_copy_only=False) for c in chunks)])
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) if c.value_lengths().to_numpy(zero_copy_only=False).any() else np.zeros(0, np.int64)
                           for c in chunks]), np.cumsum(lengths)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return _lists(column)[0].astype(np.float32, copy=False).reshape(-1, size)


def best_of(owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each owner's ``keep`` best distinct ids, grouped by owner; and where owners start."""
    order = np.lexsort((ids, owners))
    o, i = owners[order], ids[order]
    order = order[np.append(True, (o[1:] != o[:-1]) | (i[1:] != i[:-1]))[:len(o)]]
    order = order[np.lexsort((ids[order], -scores[order], owners[order]))]
    o = owners[order]
    starts = np.flatnonzero(np.append(True, o[1:] != o[:-1])) if len(o) else np.zeros(0, int)
    rank = np.arange(len(o)) - np.repeat(starts, np.diff(np.append(starts, len(o))))
    order, o = order[rank < keep], o[rank < keep]
    return order, np.flatnonzero(np.append(True, o[1:] != o[:-1])) if len(o) else starts


def _near_table(blocks: np.ndarray, owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, fresh: np.ndarray, keep: int) -> pa.Table:
    order, starts = best_of(owners, ids, scores, keep)
    offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in (ids, scores.astype(np.float32), fresh)]
    return pa.Table.from_arrays([pa.array(blocks[order][starts].astype(np.int32)), pa.array(owners[order][starts]), *lists], schema=_NEAR)


def _side_bits(size: int, seed: int, planes: int = 20) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``side``: on which side of some random planes a vector lies, one bit a plane. Near vectors share their first bits."""
    normals = np.random.default_rng(seed).normal(size=(size, planes)).astype(np.float32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _matrix(pa.chunked_array([batch["vector"]]), size) @ normals > 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits @ (1 << np.arange(planes)[::-1]))], names=[*batch.schema.names, "side"])
    return run


def cut_by_nearness(vectors: DataFrame, size: int, blocks: int, seed: int, name: str) -> DataFrame:
    """``vectors`` stored with the column ``name``: one of ``blocks`` blocks of about equal size."""
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    sides = vectors.mapInArrow(_side_bits(size, seed), f"{kind}, side bigint")
    return stored(sides.repartitionByRange(blocks, "side", "id").withColumn(name, F.spark_partition_id()).drop("side"), "vector-blocks")


def _first_lists(size: int, keep: int) -> Callable[[pa.Table], pa.Table]:
    """Exact nearest neighbours within one block."""
    def run(rows: pa.Table) -> pa.Table:
        ids, vectors, home = rows["id"].to_numpy(), _matrix(rows["vector"], size), rows["block"].to_numpy()
        k = min(keep, len(ids) - 1)
        owners, others, scores = [], [], []
        for a in range(0, len(ids) if k else 0, 1024):
            s = vectors[a:a + 1024] @ vectors.T
            s[np.arange(len(s)), np.arange(a, a + len(s))] = -np.inf
            top = np.argpartition(-s, k - 1, axis=1)[:, :k]
            owners.append(np.repeat(np.arange(a, a + len(s)), k))
            others.append(ids[top].ravel())
            scores.append(np.take_along_axis(s, top, 1).ravel())
        if not owners:
            return _NEAR.empty_table()
        owners, others = np.concatenate(owners), np.concatenate(others)
        return _near_table(home[owners], ids[owners], others, np.concatenate(scores), np.ones(len(others), bool), keep)
    return run


def _introduce(size: int, keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Members of every list in a block that haven't met: proposed to each other if they beat what the other has."""
    def run(lists: pa.Table, named: pa.Table) -> pa.Table:
        if not lists.num_rows or not named.num_rows:
            return _NEAR.empty_table()
        order = np.argsort(named["id"].to_numpy())
        ids, vectors = named["id"].to_numpy()[order], _matrix(named["vector"], size)[order]
        worst, home = named["worst"].to_numpy()[order], named["home"].to_numpy()[order]
        # Pairs that are listed already, as owner and other, both by their place here.
        known, at = _lists(named["ids"])
        owner = np.repeat(np.argsort(order), np.diff(at))
        place = np.minimum(np.searchsorted(ids, known), len(ids) - 1)
        listed = np.sort((owner * len(ids) + place)[ids[place] == known])
        members, offsets = _lists(lists["members"])
        members, new = np.searchsorted(ids, members), _lists(lists["new"])[0].astype(bool)
        pairs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
        for a, b in zip(offsets[:-1], offsets[1:]):
            own, fresh = members[a:b], new[a:b]
            if not fresh.any():
                continue
            s = vectors[own] @ vectors[own].T
            better = (s > worst[own][:, None]) & (fresh[:, None] | fresh)
            np.fill_diagonal(better, False)
            x, y = np.nonzero(better)
            pairs.append(own[x] * len(ids) + own[y])
            scores.append(s[x, y])
        pairs, first = np.unique(np.concatenate(pairs), return_index=True)
        scores = np.concatenate(scores)[first]
        if len(listed):
            unknown = listed[np.minimum(np.searchsorted(listed, pairs), len(listed) - 1)] != pairs
            pairs, scores = pairs[unknown], scores[unknown]
        owners = pairs // len(ids)
        return _near_table(home[owners], ids[owners], ids[pairs % len(ids)], scores, np.ones(len(pairs), bool), keep)
    return run


def _merge(keep: int) -> Callable[[pa.Table], pa.Table]:
    """The best of all lists that a vector has in a block."""
    def run(rows: pa.Table) -> pa.Table:
        ids, offsets = _lists(rows["ids"])
        scores, fresh = _lists(rows["scores"])[0], _lists(rows["fresh"])[0].astype(bool)
        counts = np.diff(offsets)
        return _near_table(np.repeat(rows["block"].to_numpy(), counts), np.repeat(rows["id"].to_numpy(), counts), ids, scores, fresh, keep)
    return run


def _with_listing(near: DataFrame, listed_by: int) -> DataFrame:
    """``block``, ``id`` and ``members``: itself, its list, and up to ``listed_by`` vectors that list it; ``new`` marks those found last.

    Those that list it are picked by hashed slots, new ones first, so a vector that very many others list needs no more room than any other.
    """
    edges = near.select("id", F.explode(F.arrays_zip("ids", "fresh")).alias("to"))
    slot = F.pmod(F.xxhash64("id"), F.lit(listed_by))
    back = (edges.groupBy(F.col("to.ids").alias("node"), slot.alias("slot")).agg(F.min(F.struct((~F.col("to.fresh")).alias("old"), "id")).alias("by"))
            .groupBy("node").agg(F.collect_list("by").alias("by")))
    joined = near.join(back, F.col("id") == F.col("node"), "left").withColumn("by", F.filter("by", lambda b: ~F.array_contains("ids", b["id"])))
    by = F.coalesce("by", F.array().cast("array<struct<old:boolean,id:bigint>>"))
    return joined.select("block", "id", F.concat(F.array("id"), "ids", F.transform(by, lambda b: b["id"])).alias("members"),
                         F.concat(F.array(F.lit(False)), "fresh", F.transform(by, lambda b: ~b["old"])).alias("new"))


def build_graph(vectors: DataFrame, size: int, count: int, neighbours: int = 24, listed_by: int = 16, rounds: int = 6, block_size: int = 512,
                settled: float = 0.005) -> DataFrame:
    """``id`` and ``members`` (ids of near vectors) for every row of ``vectors`` (``id``, ``vector`` of floats).

    Ends after ``rounds``, or once no more than the share ``settled`` of all list entries is new.
    """
    blocks = -(-count // block_size)
    nodes = cut_by_nearness(vectors, size, blocks, 1, "block")
    # Another way of cutting gives the first lists members from other blocks.
    crossing = cut_by_nearness(nodes, size, blocks, 2, "other_block")
    starts = [df.groupBy(by).applyInArrow(_first_lists(size, neighbours), NEAR) for df, by in ((nodes, "block"), (crossing.select("id", "vector", "block", "other_block"), "other_block"))]
    near = stored(starts[0].unionByName(starts[1]).groupBy("block").applyInArrow(_merge(neighbours), NEAR), "graph")
    for _ in range(rounds):
        lists = stored(_with_listing(near, listed_by), "graph-lists")
        meeting = lists.where(F.exists("new", lambda x: x))
        named = meeting.select(F.col("block").alias("at"), F.explode("members").alias("named")).distinct()
        last = F.when(F.size("ids") >= neighbours, F.element_at("scores", -1)).otherwise(F.lit(float("-inf"))).cast("float")
        known = near.select(F.col("id").alias("near_id"), last.alias("worst"), "ids")
        brought = (named.join(nodes.withColumnRenamed("block", "home"), F.col("named") == F.col("id")).join(known, F.col("named") == F.col("near_id"), "left")
                   .select("at", "id", "vector", "home", F.coalesce("worst", F.lit(float("-inf")).cast("float")).alias("worst"), F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids")))
        met = meeting.select("block", "members", "new").groupBy("block").cogroup(brought.groupBy("at")).applyInArrow(_introduce(size, neighbours), NEAR)
        before = near.withColumn("fresh", F.transform("fresh", lambda x: F.lit(False)))
        near = stored(met.unionByName(before).groupBy("block").applyInArrow(_merge(neighbours), NEAR), "graph")
        changed = near.agg(F.sum(F.size(F.filter("fresh", lambda x: x)))).first()[0] or 0
        if changed <= settled * count * neighbours:
            break
    return stored(_with_listing(near, listed_by).select("id", "members"), "graph-lists")


POOL = "block int, id bigint, vector array<float>, ids array<bigint>, scores array<float>, followed array<boolean>, next array<bigint>"
_POOL = pa.schema([("block", pa.int32()), ("id", pa.int64()), ("vector", pa.list_(pa.float32())), ("ids", pa.list_(pa.int64())),
                   ("scores", pa.list_(pa.float32())), ("followed", pa.list_(pa.bool_())), ("next", pa.list_(pa.int64()))])


def _look(size: int, pool: int, follow: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the vectors that queries have met (``next``) and choose whose lists to follow now."""
    def run(queries: pa.Table, named: pa.Table) -> pa.Table:
        if not queries.num_rows:
            return _POOL.empty_table()
        ids, vectors = named["id"].to_numpy(), _matrix(named["vector"], size)
        order = np.argsort(ids)
        met, at = _lists(queries["next"])
        out = []
        for row, own, vector, known, scores, followed in zip(range(queries.num_rows), queries["id"].to_numpy(), _matrix(queries["vector"], size),
                                                             queries["ids"].to_pylist(), queries["scores"].to_pylist(), queries["followed"].to_pylist()):
            new = np.setdiff1d(met[at[row]:at[row + 1]].astype(np.int64), np.array([*known, own], np.int64))
            found = vectors[order[np.searchsorted(ids, new, sorter=order)]] @ vector if len(new) else np.zeros(0, np.float32)
            everyone = np.concatenate([np.array(known, np.int64), new])
            every_score = np.concatenate([np.array(scores, np.float32), found])
            done = np.concatenate([np.array(followed, bool), np.zeros(len(new), bool)])
            best = np.lexsort((everyone, -every_score))[:pool]
            todo = best[~done[best]][:follow]
            done[todo] = True
            out.append({"block": queries["block"][row].as_py(), "id": own, "vector": vector, "ids": everyone[best], "scores": every_score[best],
                        "followed": done[best], "next": everyone[todo]})
        return pa.Table.from_pylist(out, _POOL)
    return run


def search_graph(graph: DataFrame, vectors: DataFrame, queries: DataFrame, size: int, query_count: int, pool: int = 512, follow: int = 64,
                 steps: int = 8, block_size: int = 128) -> DataFrame:
    """``id`` and ``ids``: for every query in the graph, the nearest vectors that a greedy search finds.

    ``queries`` is a part of ``vectors``; each starts at its own list.
    """
    blocks = max(1, -(-query_count // block_size))
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    state = queries.select(_block(F.col("id"), blocks).alias("block"), "id", "vector", empty("bigint").alias("ids"), empty("float").alias("scores"),
                           empty("boolean").alias("followed"), F.array("id").alias("next"))
    for _ in range(steps):
        wanted = state.select("block", F.col("id").alias("query"), F.explode("next").alias("node"))
        lists = graph.select(F.col("id").alias("node"), "members")
        # Several queries of a block follow the same lists; members are gathered per query without duplicates.
        met = (wanted.join(lists, "node").groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("members"))).alias("met")))
        state = stored(state.join(met, F.col("id") == F.col("query"), "left").withColumn("next", F.coalesce("met", empty("bigint"))).drop("query", "met"), "search")
        named = state.select(F.col("block").alias("at"), F.explode("next").alias("named")).distinct()
        brought = named.join(vectors, F.col("named") == F.col("id")).select("at", "id", "vector")
        state = stored(state.groupBy("block").cogroup(brought.groupBy("at")).applyInArrow(_look(size, pool, follow), POOL), "search")
    return state.select("id", "ids")


def nearest(rows: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every query among all other vectors.

    ``is_query`` selects the queries from ``rows``. Scores are inner products
    in double precision, ties go to the smaller id; with no more than ``k`` others all
    are returned. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do rows without an id or with another length than
    most vectors have. Ids are unique.
    """
    exact = stored(usable_vectors(rows, id_column, vector_column), "vectors")
    lengths = exact.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    exact = exact.where(F.size("vector") == size)
    # Equal vectors are one node of the graph, so a vector with very many copies can't fill the lists around it.
    # Only the k + 1 smallest ids of each can be in a result; Spark cuts to them before it shuffles.
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    same = stored(exact.withColumn("copy", order).where(F.col("copy") <= k + 1).groupBy("vector")
                  .agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")), "vectors")
    nodes = stored(same.select("id", F.col("vector").cast("array<float>").alias("vector")), "vectors")
    count = nodes.count()
    asked = stored(exact.select(F.col("id").alias(id_column), "vector").where(is_query)
                   .join(same.select("vector", F.col("id").alias("node")), "vector").select(F.col(id_column).alias("query_id"), "node"), "queries")
    chosen = nodes.join(asked.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    found = search_graph(build_graph(nodes, size, max(1, count)), nodes, chosen, size, chosen.count())

    pairs = found.select(F.col("id").alias("node"), F.explode(F.concat(F.array("id"), F.slice("ids", 1, 2 * k))).alias("near"))
    product = F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    scored = (pairs.join(same.select(F.col("id").alias("node"), F.col("vector").alias("x")), "node")
              .join(same.select(F.col("id").alias("near"), F.col("vector").alias("y"), "ids"), "near")
              .select("node", product.alias("score"), F.explode("ids").alias("vec_id")))
    hits = asked.join(scored, "node").where("vec_id != query_id")
    ordered = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    return (hits.groupBy("query_id").agg(ordered.alias("best")).select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))
