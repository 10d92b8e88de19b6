"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

All rows are written once as Parquet blocks, ordered by label and then along a
Hilbert curve, so that a block holds vectors that lie close together. A zone map
keeps the smallest and largest value of every dimension in each block. From these, interval
arithmetic bounds the inner product of an anchor with anything in a block, and
an anchor visits only the blocks that can hold a score it looks for.

Scores are whole numbers, so results are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from parcelscope.llm.common import slices
from parcelscope.session import scratch_path, stored

# Zone maps hold at most this many ranges (blocks x dimensions), so they fit any task.
ZONE_CELLS = 1 << 20
# The largest absolute component after scaling: keeps a score and a row's place together within 64 bits.
LARGEST = 1 << 18
FOUND = "anchor_id bigint, place int, id bigint, score bigint"


def hilbert_order(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of every point (whole numbers of ``bits`` bits, one column a dimension) along a Hilbert curve."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    # From the coarsest cells to the finest, turn or mirror the finer bits as the curve does inside each cell.
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & finer)
            axes[0] = np.where(upper, axes[0] ^ finer, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turn) >> bit & 1
    return place


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def usable_rows(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """``id, label, vector`` with whole-number components, of rows that have all three and only finite components."""
    v = F.col(vector_column).cast("array<double>")
    known = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"), v.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return known.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).select("id", "label", F.transform("v", lambda x: F.floor(x * scale)).alias("vector"))


def _along_curve(spans: list[tuple[int, float, float]], size: int, bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``curve``, a row's place on the Hilbert curve through the given dimensions, each cut evenly between two values."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch["vector"], size)
            cells = [np.floor((m[:, i] - low) * ((1 << bits) / (high - low + 1))) for i, low, high in spans]
            place = hilbert_order(np.column_stack(cells).astype(np.int64), bits) if spans else np.zeros(len(m), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*batch.schema.names, "curve"])
    return run


class Blocks:
    """Rows stored in Parquet blocks with a zone map over them."""

    def __init__(self, rows: DataFrame, block_rows: int, piece_rows: int = 1 << 15, curve_bits: int = 60):
        spark = rows.sparkSession
        common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        self.size, count = (common["size"], common["count"]) if common else (0, 0)
        rows = rows.where(F.size("vector") == self.size)
        as_vector = array_to_vector(F.col("vector").cast("array<double>"))
        self.zones = None
        if not count:
            return
        spread = rows.select(Summarizer.metrics("min", "max", "variance").summary(as_vector).alias("s")).first()["s"]
        if max(np.abs(spread["min"].toArray()).max(initial=0), np.abs(spread["max"].toArray()).max(initial=0)) > LARGEST:
            raise ValueError(f"components pass {LARGEST} after scaling; use a smaller scale")
        # The curve runs through the widest dimensions, which tell vectors apart best.
        widest = np.argsort(-spread["variance"].toArray(), kind="stable")[:8]
        spans = [(int(i), float(spread["min"][int(i)]), float(spread["max"][int(i)])) for i in widest]
        placed = rows.mapInArrow(_along_curve(spans, self.size, curve_bits // max(1, len(spans))), "id bigint, label bigint, vector array<bigint>, curve bigint")

        blocks = max(1, min(-(-count // block_rows), ZONE_CELLS // max(1, self.size)))
        path = scratch_path(spark, "vector-blocks")
        (placed.select("id", "label", F.col("vector").cast("array<int>").alias("vector"), "curve").repartitionByRange(blocks, "label", "curve", "id")
         .withColumn("block", F.spark_partition_id()).drop("curve").write.partitionBy("block").parquet(path))
        self.rows = spark.read.schema("id bigint, label bigint, vector array<int>, block int").parquet(path)
        found = (self.rows.groupBy("block").agg(Summarizer.metrics("min", "max").summary(as_vector).alias("s"), F.min("label").alias("first"),
                                                F.max("label").alias("last"), F.count("*").alias("rows"))
                 .select("block", vector_to_array("s.min").alias("low"), vector_to_array("s.max").alias("high"), "first", "last", "rows").orderBy("block").collect())
        self.zones = {name: np.array([r[name] for r in found]) for name in ("block", "low", "high", "first", "last")}
        # A block of more rows than one task should hold is met in pieces.
        self.pieces = -(-max(r["rows"] for r in found) // piece_rows)


def _choose(zones: dict[str, np.ndarray], size: int, same_label: bool, first_visit: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``blocks``: the most promising block of every anchor, or else all others that can hold a score within one of its ranges."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            m, label = _matrix(batch["vector"], size), batch["label"].to_numpy()[:, None]
            plus, minus = np.maximum(m, 0), np.minimum(m, 0)
            most = plus @ zones["high"].T + minus @ zones["low"].T
            least = plus @ zones["low"].T + minus @ zones["high"].T
            if same_label:
                fits = (zones["first"] <= label) & (label <= zones["last"])
            else:
                fits = (zones["first"] != label) | (zones["last"] != label)
            wanted = np.zeros(most.shape, bool)
            for row, (lows, highs) in enumerate(zip(batch["lows"].to_pylist(), batch["highs"].to_pylist())):
                for low, high in zip(lows, highs):
                    wanted[row] |= (most[row] >= low) & (least[row] <= high) & (low <= high)
            # The first visit goes where most can be found, whatever the ranges, so that the second visit knows it.
            best = np.argmax(np.where(fits, most, -np.inf), axis=1)
            rows = np.arange(len(m))
            first = fits[rows, best]
            if first_visit:
                chosen = [zones["block"][[b]] if ok else [] for b, ok in zip(best, first)]
            else:
                wanted &= fits
                wanted[rows[first], best[first]] = False
                chosen = [zones["block"][w] for w in wanted]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], names=[*batch.schema.names, "blocks"])
    return run


def _score(size: int, keep: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``keep`` best rows of a block for every range of every anchor."""
    schema = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return schema.empty_table()
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], size)
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1))
        ids, labels, vectors = ids[new], labels[new], vectors[new]
        before = np.arange(len(ids))[::-1]
        found = []
        step = max(1, (1 << 22) // len(ids))
        for a in range(0, anchors.num_rows, step):
            part = anchors.slice(a, step)
            scores = (_matrix(part["vector"], size) @ vectors.T).astype(np.int64)
            for own, label, lows, highs, score in zip(part["id"].to_pylist(), part["label"].to_pylist(), part["lows"].to_pylist(), part["highs"].to_pylist(), scores):
                able = ((labels == label) if same_label else (labels != label)) & (ids != own)
                for place, (low, high) in enumerate(zip(lows, highs)):
                    at = np.flatnonzero(able & (score >= low) & (score <= high))
                    if len(at) > keep:  # of equal scores, the smaller id is worth more
                        at = at[np.argpartition(-(score[at] * len(ids) + before[at]), keep - 1)[:keep]]
                    found.append((np.full(len(at), own), np.full(len(at), place, np.int32), ids[at], score[at]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)
    return run


def best_in_ranges(blocks: Blocks, anchors: DataFrame, anchor_count: int, keep: int, same_label: bool, wave: int = 1 << 16) -> DataFrame:
    """``anchor_id, place, id, score, rank``: the ``keep`` best rows with ``lows[place] <= score <= highs[place]``.

    ``anchors`` has ``id, label, vector, lows, highs``. The best scores of a first
    block raise the lower ends, so the second visit skips whatever can't beat them.
    """
    waves = max(1, -(-anchor_count // wave))
    kind = "id bigint, label bigint, vector array<int>, lows array<bigint>, highs array<bigint>"

    def visit(seekers: DataFrame, first_visit: bool) -> DataFrame:
        chosen = stored(seekers.mapInArrow(_choose(blocks.zones, blocks.size, same_label, first_visit), f"{kind}, blocks array<int>"), "blocks-to-visit")
        # No more blocks than a zone map holds: their list may come here and select the files to read.
        wanted = [r["block"] for r in chosen.select(F.explode("blocks").alias("block")).distinct().collect()]
        keys = ["block", "piece", "wave"]
        visitors = (chosen.withColumn("block", F.explode("blocks")).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(blocks.pieces - 1))))
                    .withColumn("wave", F.pmod(F.xxhash64("id"), F.lit(waves)).cast("int")).drop("blocks"))
        met = (blocks.rows.where(F.col("block").isin(wanted)).withColumn("piece", F.pmod(F.xxhash64("id"), F.lit(blocks.pieces)).cast("int"))
               .withColumn("wave", F.explode(F.sequence(F.lit(0), F.lit(waves - 1)))))
        return stored(visitors.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInArrow(_score(blocks.size, keep, same_label), FOUND), "scored")

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    first = visit(anchors, True)
    reached = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == keep)
    reached = reached.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("reached"))
    raised = F.transform("lows", lambda low, place: F.greatest(low, F.col("reached")[place]))
    second = visit(anchors.join(reached, F.col("id") == F.col("anchor_id"), "left").select("id", "label", "vector", raised.alias("lows"), "highs"), False)
    return first.unionByName(second).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, id_column: str, vector_column: str, label_column: str, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        band: tuple[int, int] = (80, 100), scale: int = 256, block_rows: int = 1024) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors that ``is_anchor`` selects from ``rows``.

    A score is the inner product with the anchor after each component x became
    floor(scale * x). An anchor's positives are its best ``positives`` other rows of the same
    label. For each, the best ``negatives`` rows of other labels are returned whose score lies
    between the two percentages of the positive's. Equal scores go by the smaller id.

    Labels and ids are whole numbers. Rows without an id, a label or a vector, with a null or
    non-finite component, or with another length than most vectors have take no part. A row repeated exactly
    counts once; of different anchors with one id the smallest is taken. Other columns are ignored.
    """
    spark = rows.sparkSession
    whole = usable_rows(rows, id_column, vector_column, label_column, scale)
    blocks = Blocks(stored(whole, "whole-vectors"), block_rows)
    if blocks.zones is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    asked = usable_rows(rows.where(is_anchor), id_column, vector_column, label_column, scale).where(F.size("vector") == blocks.size)
    anchors = stored(asked.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("id", "row.label", F.col("row.vector").cast(ArrayType(IntegerType())).alias("vector")), "anchors")
    count = anchors.count()

    everything = 1 << 62
    anywhere = anchors.select("*", F.array(F.lit(-everything)).alias("lows"), F.array(F.lit(everything)).alias("highs"))
    own = stored(best_in_ranges(blocks, anywhere, count, positives, same_label=True)
                 .select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole-number ends of the band; below zero a band is empty, since its lower end is the larger one.
    low, high = F.expr(f"({band[0]} * positive_score + 99) DIV 100"), F.expr(f"({band[1]} * positive_score) DIV 100")
    ranges = (own.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("r"))
              .select("anchor_id", "r.low", "r.high"))
    seeking = anchors.join(ranges, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", F.col("low").alias("lows"), F.col("high").alias("highs"))
    other = best_in_ranges(blocks, seeking, count, negatives, same_label=False)
    return (other.join(own, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
