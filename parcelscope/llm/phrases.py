"""Phrases whose words stand together more often than chance explains.

Only the longest windows are counted: every word opens one window of itself
and the words that follow it in its piece of text, padded with nulls where the
piece ends. A shorter phrase occurs once for every window that it begins, so
its count is a sum over windows, which a rollup over ever shorter prefixes
gives.

Most windows of a large text occur once, and their words take far more room
than the text itself. A first pass therefore counts only numbers that stand
for phrases. Where a number is too rare, so is every phrase with that number,
and the second pass ends its windows before that phrase. The words of the
others are then counted exactly.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import stored

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
PHRASE_WORD = r"[^\x20\x09]+"
RANGES = 1024  # of phrase numbers, each counted by one task


def open_windows(docs: DataFrame, text: str, group: str, longest: int, no_group: str = "und") -> DataFrame:
    """``grp, w1, w2, ...``: the window of ``longest`` words that each word opens, cut short by the end of its piece."""
    pieces = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(no_group)).alias("grp"), F.explode(F.split(F.col(text), PIECE_ENDS)).alias("piece"))
    # Only A-Z change; where every character is one byte, the much quicker lower() does the same.
    ascii_only = F.length("piece") == F.octet_length("piece")
    pieces = pieces.withColumn("piece", F.when(ascii_only, F.lower("piece")).otherwise(F.translate("piece", string.ascii_uppercase, string.ascii_lowercase)))
    words = pieces.select("grp", F.regexp_extract_all("piece", F.lit(PHRASE_WORD), F.lit(0)).alias("w1"))
    # Zipping a list with itself, led by one and by more words, pads the shorter lists with nulls.
    led = words.select("grp", "w1", *(F.slice("w1", k, F.greatest(F.size("w1"), F.lit(1))).alias(f"w{k}") for k in range(2, longest + 1)))
    return led.select("grp", F.inline(F.arrays_zip(*(f"w{k}" for k in range(1, longest + 1)))))


def _phrase_numbers(longest: int) -> list[Column]:
    """A number below 2^32 for each phrase of two words and more that begins a window."""
    return [F.xxhash64("grp", *(f"w{i}" for i in range(1, k + 1))).bitwiseAND(F.lit(2 ** 32 - 1)) for k in range(2, longest + 1)]


def _deal(batches: Iterable[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Phrase numbers in order, by range, each repeated at most ``min_count`` times."""
    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        numbers = np.sort(np.concatenate(held))
        later = numbers[min_count:]
        numbers = np.concatenate([numbers[:min_count], later[later != numbers[:len(later)]]])
        ends = np.searchsorted(numbers, np.arange(RANGES + 1, dtype=np.uint64) * (2 ** 32 // RANGES))
        parts = [numbers[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:])]
        return pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), pa.array(parts, pa.binary())], ["part", "numbers"])

    held, size = [], 0
    for batch in batches:
        held += [column.drop_null().to_numpy().astype(np.uint32) for column in batch.columns]
        size += batch.num_rows * batch.num_columns
        if size >= 2 ** 23:
            yield dealt(held)
            held, size = [], 0
    if held:
        yield dealt(held)


def frequent_numbers(windows: DataFrame, longest: int, min_count: int) -> np.ndarray:
    """2^27 bits, one for every 32 phrase numbers in a row: set if one of them occurs ``min_count`` times.

    The size is fixed: on very large texts more rare phrases share a bit with a frequent one, and are counted in full.
    """
    def bits(part: pa.Table) -> pa.Table:
        numbers = np.sort(np.frombuffer(b"".join(part["numbers"].to_pylist()), dtype=np.uint32))
        last = numbers[min_count - 1:]
        frequent = last[last == numbers[:len(last)]]
        found = np.zeros(2 ** 27 // RANGES, dtype=bool)
        found[(frequent >> 5) % len(found)] = True
        return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())})

    numbers = windows.select(*(F.when(F.col(f"w{k}").isNotNull(), number).alias(f"n{k}") for k, number in enumerate(_phrase_numbers(longest), 2)))
    dealt = numbers.mapInArrow(lambda batches: _deal(batches, min_count), "part int, numbers binary")
    found = {row["part"]: row["bits"] for row in dealt.groupBy("part").applyInArrow(bits, "part int, bits binary").collect()}
    none = bytes(2 ** 24 // RANGES)
    return np.frombuffer(b"".join(found.get(part, none) for part in range(RANGES)), dtype=np.uint8)


def count_windows(docs: DataFrame, text: str, group: str, longest: int, min_count: int) -> DataFrame:
    """``grp, w1, w2, ..., f``: how often each window occurs, ended before the first phrase that surely occurs fewer than ``min_count`` times."""
    windows = open_windows(docs, text, group, longest)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_numbers(windows, longest, max(min_count, 1)))

    @F.pandas_udf("int")
    def words_kept(*numbers: pd.Series) -> pd.Series:
        kept, going = np.ones(len(numbers[0]), dtype=np.int32), True
        for number in numbers:
            bit = number.to_numpy() >> 5
            going = going & (frequent.value[bit >> 3] >> (bit & 7) & 1).astype(bool)
            kept += going
        return pd.Series(kept)

    names = [f"w{k}" for k in range(1, longest + 1)]
    ended = windows.withColumn("kept", words_kept(*_phrase_numbers(longest)))
    ended = ended.select("grp", "w1", *(F.when(F.col("kept") >= k, F.col(f"w{k}")).alias(f"w{k}") for k in range(2, longest + 1)))
    return ended.groupBy("grp", *names).agg(F.count("*").alias("f"))


def frequent_phrases(windows: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``grp, phrase, f`` for every phrase of up to ``longest`` words with ``f >= min_count``; the empty phrase counts all words."""
    names = [f"w{k}" for k in range(1, longest + 1)]
    whole = windows.where(F.col(names[-1]).isNotNull()).select("grp", F.array(*names).alias("phrase"), "f")
    # Prefix lengths longest - 1, ..., 0; a bit of the level is set for every column that is summed over.
    sums = windows.rollup("grp", *names[:-1]).agg(F.sum("f").alias("f"), F.grouping_id().alias("level"))
    sums = sums.where(F.col("f") >= min_count)
    shorter = [sums.where((F.col("level") == 2 ** (longest - 1 - k) - 1) & (F.col(names[k - 1]).isNotNull() if k else F.lit(True)))
               .select("grp", F.array(*names[:k]).cast("array<string>").alias("phrase"), "f") for k in range(longest)]
    return reduce(DataFrame.unionByName, shorter, whole.where(F.col("f") >= min_count))


def _product(*factors: Column) -> Column:
    """An exact product of whole numbers, which may pass 64 bits."""
    return reduce(lambda x, y: x * y, (f.cast("decimal(18,0)") for f in factors))


def mine_phrases(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 3, min_count: int = 10, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """``grp, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to ``longest`` words in every group.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the group; ``score`` is a million times ``a * a / (l * r)``,
    rounded down. Left out are phrases that occur fewer than ``min_count`` times, and
    those with ``covered_percent`` of their occurrences, or more, inside one longer phrase.

    Letters A-Z count as a-z. Null and empty texts have no words; rows without a group form the
    group ``und``. Repeated rows count each time. Equal scores are ordered by ``a`` and
    then by the phrase's bytes. Other columns are ignored.
    """
    frequent = stored(frequent_phrases(stored(count_windows(docs, text, group, longest, min_count), "phrase-windows"), longest, min_count), "phrases")
    phrases = frequent.where(F.size("phrase") >= 2).withColumnRenamed("f", "a")

    # A part occurs at least as often as its phrase, so all parts are among the frequent phrases.
    cuts = phrases.select("grp", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("right"))
    parts = cuts.join(frequent.select("grp", F.col("phrase").alias("left"), F.col("f").alias("l")), ["grp", "left"])
    parts = parts.join(frequent.select("grp", F.col("phrase").alias("right"), F.col("f").alias("r")), ["grp", "right"])
    parts = parts.withColumn("over", _product(F.col("a"), F.col("a")) * F.lit(1000000)).withColumn("under", _product(F.col("l"), F.col("r")))
    weakest = parts.groupBy("grp", "phrase", "a").agg(F.min(F.struct(F.expr("over DIV under").alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("phrase") - n + 1), lambda start: F.slice("phrase", start, n))))
    covers = phrases.where(F.size("phrase") > 2).select("grp", F.explode(inside).alias("phrase"), "a").groupBy("grp", "phrase").agg(F.max("a").alias("longer"))
    alone = weakest.join(covers, ["grp", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    best = alone.select("grp", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = frequent.where(F.size("phrase") == 0).select("grp", F.col("f").alias("n"))
    return ranked.join(words, "grp").select("grp", "rank", "phrase", "a", "l", "r", "n", "score")
