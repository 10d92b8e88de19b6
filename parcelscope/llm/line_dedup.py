"""Remove repeated lines across documents, equal ones and those one edit apart.

Lines one edit apart share a deletion variant: a substitution leaves the same
text once the differing character is deleted from both, an insertion leaves
the shorter line once it is deleted from the longer. Joining lines on hashed
variants finds all such pairs; the edit distance of each is then checked.

A line of n characters has n variants, so only lines that can have a partner
emit them: one edit leaves the first or the second half of a line as it was,
and lines whose halves occur nowhere else are out at once.

Short lines are only compared as a whole: many of them are one edit apart by
chance.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import slices, stored
from parcelscope.llm.shingles import mix

# Lines whose places are sent to every task; more are joined by document, since a document may hold any number of them.
BROADCAST_LINES = 1_000_000
# Any character but control characters and white space; Python and Java read the pattern alike.
VISIBLE = r"[^\x00-\x20\x7F-\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _hash(*parts) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def half_keys(line: str) -> list[int]:
    """Keys of a line's halves. Lines one edit apart share one.

    The halves are cut by the length of the shorter line, which may be this one or one character less.
    """
    keys = set()
    for n in (len(line), len(line) - 1):
        keys |= {_hash("start", n, line[:n // 2]), _hash("end", n, line[len(line) - (n - n // 2):])}
    return sorted(keys)


def deletion_variants(line: str) -> np.ndarray:
    """Hashes of the whole line and of the line without each of its characters, in this order."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(codes), _BASE, np.uint64)
    powers[:1] = 1
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes) * np.multiply.accumulate(powers), out=sums[1:])
    without = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    return np.append(sums[-1:], without).view(np.int64)


def _lines(min_chars: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out: list[list] = [[], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    if len(line) >= min_chars or re.search(VISIBLE, line):
                        for column, value in zip(out, (_hash(line), doc_id, number, half_keys(line) if len(line) >= min_chars else None)):
                            column.append(value)
                if len(out[0]) > 20_000:
                    yield _batch(out)
                    out = [[], [], [], []]
            yield _batch(out)

    def _batch(out):
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int32()),
                                           pa.array(out[3], pa.list_(pa.int64()))], ["line", "doc_id", "number", "halves"])
    return run


def _variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for line, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            keys = deletion_variants(text)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), line)), pa.array(keys), pa.array(np.arange(-1, len(keys) - 1, dtype=np.int32))],
                                             ["line", "variant", "place"])


def kept_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``doc_id`` and ``kept``: numbers (from 0) of the lines that stay, without blank ones under ``min_chars`` characters.

    The earliest of all equal lines stays, by document id and place, unless it
    has at least ``min_chars`` characters and an earlier such line is one edit away.
    """
    found = stored(docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                   .mapInArrow(_lines(min_chars), "line bigint, doc_id bigint, number int, halves array<bigint>")
                   .groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.first("halves").alias("halves")), "lines")
    halves = found.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    partnered = stored(halves.join(shared, "half").select("line").distinct(), "lines-partnered")

    # The texts of those lines, each read from its first document.
    wanted = found.join(partnered, "line", "left_semi").groupBy("first.doc_id").agg(F.collect_list(F.struct("line", "first.number")).alias("wanted"))
    wanted = stored(wanted.select(F.col("doc_id").alias("id"), "wanted"), "lines-wanted")
    wanted = F.broadcast(wanted) if partnered.count() <= BROADCAST_LINES else wanted
    texts = stored(docs.join(wanted, F.col("doc_id") == F.col("id")).select(F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("w"))
                   .select("w.line", F.element_at("lines", F.col("w.number") + 1).alias("text")).dropDuplicates(["line"]), "lines-texts")
    order = found.select("line", "first")
    variants = stored(texts.mapInArrow(_variants, "line bigint, variant bigint, place int").join(order, "line"), "lines-variants")

    # Substitutions: variants without the same place. Every line is paired with the earliest, which is one edit from all others.
    gaps = variants.where("place >= 0")
    earliest = gaps.groupBy("variant", "place").agg(F.min(F.struct("first", "line")).alias("e"), F.count(F.lit(1)).alias("n")).where("n > 1")
    substituted = gaps.join(earliest, ["variant", "place"]).select(F.col("e.line").alias("early"), F.col("line").alias("late"))
    # Insertions: a variant that is another line as a whole.
    whole = variants.where("place = -1").select("variant", F.col("line").alias("short"), F.col("first").alias("short_first"))
    inserted = gaps.join(whole, "variant").select(F.when(F.col("short_first") < F.col("first"), F.col("short")).otherwise(F.col("line")).alias("early"),
                                                  F.when(F.col("short_first") < F.col("first"), F.col("line")).otherwise(F.col("short")).alias("late"))
    pairs = substituted.unionByName(inserted).where("early != late").distinct()
    near = (pairs.join(texts.select(F.col("line").alias("early"), F.col("text").alias("x")), "early")
            .join(texts.select(F.col("line").alias("late"), F.col("text").alias("y")), "late")
            .where(F.levenshtein("x", "y", 1) == 1).select(F.col("late").alias("line")).distinct())
    return (order.join(near, "line", "left_anti").groupBy("first.doc_id").agg(F.collect_list("first.number").alias("kept")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``__removed``, how many.

    Needs ``doc_id`` (unique) and ``text``; other columns pass through.
    Lines shorter than ``min_chars`` go if an equal line came before, longer
    ones also if it was one edit away. Short blank lines stay, since they
    separate paragraphs. Null texts stay null and empty ones empty; a document whose
    lines are all repeated keeps an empty text. Documents without an id are unchanged.
    """
    kept = kept_lines(docs, min_chars).select(F.col("doc_id").alias("__id"), F.col("kept").alias("__kept"))
    lines = F.split("text", "\n", -1)
    rows = docs.join(kept, F.col("doc_id") == F.col("__id"), "left")
    # One flag a line, so that no line searches the list of kept ones: each kept number adds the gap before it and itself.
    order = F.array_sort(F.coalesce("__kept", F.array().cast("array<int>")))
    before = F.concat(F.array(F.lit(-1)), F.slice(order, 1, F.greatest(F.size(order) - 1, F.lit(0))))
    flags = F.flatten(F.transform(F.filter(F.arrays_zip(before.alias("last"), order.alias("at")), lambda x: x["at"].isNotNull()),
                                  lambda x: F.concat(F.array_repeat(F.lit(False), x["at"] - x["last"] - 1), F.array(F.lit(True)))))
    blank = lambda line: (F.length(line) < min_chars) & ~line.rlike(VISIBLE)
    marked = F.zip_with(lines, flags, lambda line, kept: F.struct(line.alias("line"), (F.coalesce(kept, F.lit(False)) | blank(line) | F.col("doc_id").isNull()).alias("stays")))
    stays = F.transform(F.filter(marked, lambda x: x["stays"]), lambda x: x["line"])
    return (rows.withColumn("__stays", stays).withColumn("__removed", F.coalesce(F.size(lines) - F.size("__stays"), F.lit(0)))
            .withColumn("text", F.when(F.col("text").isNotNull(), F.array_join("__stays", "\n"))).drop("__id", "__kept", "__stays"))
