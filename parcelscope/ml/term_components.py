"""Truncated SVD of texts as weighted terms, for vocabularies too wide for a term-by-term matrix.

The matrix A has a row per text and a column per term. A random block of a
few dozen vectors over terms is multiplied by AᵀA and made orthonormal, again and again,
which turns it towards the leading right singular vectors. Each multiplication is one pass over
blocks of texts, and each block is brought only the terms that it uses. What reaches the driver is
as wide as the block of vectors, never as the vocabulary.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.session import stored

TERM = r"[\p{L}\p{M}\p{Nd}]+"


@F.pandas_udf(T.StringType())
def composed_lower(texts: pd.Series) -> pd.Series:
    """Lower case with letters and their accents composed (NFC)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore")


def _numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and where each list starts and ends."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))


def _multiplied(texts: pa.Table, terms: pa.Table, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A times the vectors for a block of texts; and its entries' terms (by place), values and texts."""
    ids = terms["id"].to_numpy()
    order = np.argsort(ids)
    vectors = _numbers(terms["vector"])[0].reshape(len(ids), -1) @ turn
    at, offsets = _numbers(texts["terms"])
    place = order[np.searchsorted(ids, at, sorter=order)]
    values = _numbers(texts["weights"])[0]
    return np.add.reduceat(values[:, None] * vectors[place], offsets[:-1]), place, values, np.repeat(np.arange(texts.num_rows), np.diff(offsets))


def _forth_and_back(turn: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """AᵀA times the vectors, as far as one block of texts adds to it."""
    def run(texts: pa.Table, terms: pa.Table) -> pa.Table:
        product, place, values, owner = _multiplied(texts, terms, turn)
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.diff(place[order], prepend=-1))
        added = np.add.reduceat((values * texts["rows"].to_numpy()[owner])[order, None] * product[owner[order]], starts)
        flat = pa.ListArray.from_arrays(np.arange(0, added.size + 1, added.shape[1], dtype=np.int32), pa.array(added.ravel()))
        return pa.table({"id": terms["id"].to_numpy()[place[order][starts]], "vector": flat})
    return run


def _forth(turn: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, terms: pa.Table) -> pa.Table:
        product = _multiplied(texts, terms, turn)[0]
        flat = pa.ListArray.from_arrays(np.arange(0, product.size + 1, product.shape[1], dtype=np.int32), pa.array(product.ravel()))
        return pa.table({"text": texts["text"], "rows": texts["rows"], "vector": flat})
    return run


def inner_products(rows: DataFrame, width: int) -> np.ndarray:
    """``width`` x ``width`` inner products of the columns of ``vector``, each row counted ``rows`` times."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            v = batch["vector"].flatten().to_numpy().reshape(-1, width)
            total += v.T @ (v * batch["rows"].to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["products"])
    parts = rows.select("vector", "rows").mapInArrow(run, "products array<double>")
    return parts.select(Summarizer.sum(array_to_vector("products"))).first()[0].toArray().reshape(width, width)


def weighted_terms(texts: DataFrame, block_texts: int, width: int) -> tuple[DataFrame, DataFrame]:
    """Of distinct texts (``text``, ``rows``): their terms with weights in blocks, and the terms with a random start vector."""
    total = texts.agg(F.sum("rows")).first()[0] or 0
    blocks = max(1, -(-texts.count() // block_texts))
    words = texts.select("text", "rows", F.explode(F.regexp_extract_all(composed_lower("text"), F.lit(TERM), F.lit(0))).alias("term"))
    counts = stored(words.groupBy("text", "rows", "term").agg(F.count("*").alias("times")), "term-counts")
    signs = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda k: F.when(F.xxhash64("term", k) % 2 == 0, 1.0).otherwise(-1.0))
    terms = stored(counts.groupBy("term").agg(F.log((F.lit(total) + 1) / (F.sum("rows") + 1)).alias("weight"))
                   .select("term", "weight", F.monotonically_increasing_id().alias("id"), signs.alias("vector")), "terms")
    entries = (counts.join(terms.select("term", "weight", "id"), "term").groupBy("text", "rows")
               .agg(F.collect_list(F.struct("id", (F.col("times") * F.col("weight")).alias("x"))).alias("t"))
               .select(F.pmod(F.xxhash64("text"), F.lit(blocks)).alias("block"), "text", "rows", F.col("t.id").alias("terms"), F.col("t.x").alias("weights")))
    return stored(entries, "weighted-terms"), terms.select("id", "vector")


def term_components(df: DataFrame, text: str, k: int = 50, spare: int = 30, passes: int = 6, block_texts: int = 20_000, out: str = "components") -> DataFrame:
    """``df`` with the products of each row's weighted terms and the ``k`` leading right singular vectors of all rows.

    Terms are runs of letters, combining marks and digits, whatever their case. A term weighs its count in the
    row times ln((n + 1) / (d + 1)), for n rows, d of them with the term. Nothing is centred; equal texts are
    handled once but count each time. Rows without text or terms get zeros, and so do components beyond the matrix's rank.
    """
    width = k + spare
    keyed = df.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    texts = stored(keyed.groupBy(F.col("__text").alias("text")).agg(F.count("*").alias("rows")), "texts")
    entries, vectors = weighted_terms(texts, block_texts, width)
    zeros = F.array_repeat(F.lit(0.0), k)
    if entries.isEmpty():
        return df.withColumn(out, zeros)
    used = stored(entries.select("block", F.explode("terms").alias("term")).distinct(), "terms-by-block")

    def over_blocks(vectors: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        brought = used.join(vectors, F.col("term") == F.col("id")).select("block", "id", "vector")
        return entries.groupBy("block").cogroup(brought.groupBy("block")).applyInArrow(step, schema)

    turn = np.eye(width)
    for _ in range(passes):
        parts = over_blocks(vectors, _forth_and_back(turn), "id bigint, vector array<double>")
        vectors = stored(parts.groupBy("id").agg(vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias("vector")), "term-vectors")
        # Turned by this, the vectors are orthonormal; directions that the matrix lacks vanish.
        sizes, axes = np.linalg.eigh(inner_products(vectors.withColumn("rows", F.lit(1)), width))
        real = sizes > 1e-12 * max(sizes.max(), 1e-300)
        turn = np.where(real, axes / np.sqrt(np.where(real, sizes, 1)), 0)
    projected = stored(over_blocks(vectors, _forth(turn), "text string, rows bigint, vector array<double>"), "projected-texts")
    squares, axes = np.linalg.eigh(inner_products(projected, width))
    best = np.argsort(-squares)[:k]
    final = np.where(squares[best] > 1e-10 * max(squares.max(), 1e-300), axes[:, best], 0)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def turned(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows.to_numpy()) @ final)) if len(rows) else rows

    found = projected.select(F.col("text").alias("__text"), turned("vector").alias(out))
    return keyed.drop(out).join(found, "__text", "left").drop("__text").withColumn(out, F.coalesce(out, zeros))
