"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased; n-grams of one to three characters, with word edges
marked by one blank, are hashed into a fixed number of buckets. Counting and
scoring run in NumPy over Arrow batches. The broadcast model is one row of
log-probabilities per bucket: languages x buckets numbers, whatever the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from parcelscope.llm.common import slices, unit_hash

UNKNOWN = "und"
BUCKET_BITS = 16
WINDOW = 1 << 19  # characters handled at once


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # per language
    log_prob: np.ndarray  # buckets x languages


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, a 0 before and after each; where each text starts."""
    padded = [f" {(t or '').lower()} " for t in texts]
    starts = np.zeros(len(padded) + 1, np.int64)
    np.cumsum([len(t) for t in padded], out=starts[1:])
    raw = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    return _letters()[raw], starts


def _grams(codes: np.ndarray, begin: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and buckets of the n-grams that start in ``begin:end``, for n = 1, 2, 3."""
    c = codes[begin:min(end + 2, len(codes))]
    n = end - begin
    padded = np.zeros(n + 2, np.uint32)
    padded[:len(c)] = c
    one, two, three = padded[:n], padded[1:n + 1], padded[2:n + 2]
    shift = np.uint32(32 - BUCKET_BITS)
    mix = np.uint32(2654435761)
    for keep, key in ((one > 0, one), ((one > 0) | (two > 0), one * np.uint32(40503) + two + np.uint32(7)),
                      (two > 0, (one * np.uint32(40503) + two) * np.uint32(48271) + three + np.uint32(13))):
        at = np.flatnonzero(keep)
        yield at, ((key[at] ^ (key[at] >> np.uint32(15))) * mix) >> shift


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of texts of about WINDOW characters together; a longer text is a run of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t or "") + 2
        if i > start and size + n > WINDOW:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def _windows(length: int) -> Iterator[tuple[int, int]]:
    return ((a, min(a + WINDOW, length)) for a in range(0, length, WINDOW))


def _count(languages: list[str]):
    buckets = 1 << BUCKET_BITS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), buckets), np.int64)
        for batch in slices(batches):
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i, language in enumerate(languages):
                own = [t for t, x in zip(texts, langs) if x == language]
                for a, b in _slices(own):
                    codes, _ = _codes(own[a:b])
                    for begin, end in _windows(len(codes)):
                        for _, bucket in _grams(codes, begin, end):
                            totals[i] += np.bincount(bucket, minlength=buckets)
        which, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(which, pa.int32()), pa.array(bucket, pa.int32()), pa.array(totals[which, bucket])],
                                         ["language", "bucket", "n"])

    return run


def fit_language_model(docs: DataFrame, per_language: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null are ignored.

    At most about ``per_language`` documents of each language are read, drawn by
    a hash of ``doc_id`` so that reruns agree; priors count all of them.
    Without any labelled text the model knows no language.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    seen = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(seen)
    buckets = 1 << BUCKET_BITS
    counts = np.zeros((len(languages), buckets))
    if languages:
        share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / seen[k]))]), F.col("lang"))
        drawn = labelled.where(unit_hash(F.lit("language"), F.col("doc_id")) < share).select("text", "lang")
        for r in (drawn.mapInArrow(_count(languages), "language int, bucket int, n bigint")
                  .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
                  .groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("all")).collect()):
            found = np.array([(x["bucket"], x["n"]) for x in r["all"]])
            counts[r["language"], found[:, 0]] = found[:, 1]
    smooth = counts + smoothing
    log_prob = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
    prior = np.log(np.array([seen[x] for x in languages], float) / max(1, sum(seen.values())))
    return LanguageModel(languages, prior, np.ascontiguousarray(log_prob))


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most probable language and its posterior probability for each text."""
    names, scores = [], []
    for a, b in _slices(texts):
        codes, starts = _codes(texts[a:b])
        sums = np.zeros((b - a, len(model.languages)))
        for begin, end in _windows(len(codes)):
            first = np.searchsorted(starts, begin, "right") - 1
            last = np.searchsorted(starts, end, "left")
            edges = np.maximum(starts[first:last], begin) - begin
            for at, bucket in _grams(codes, begin, end):
                cuts = np.append(np.searchsorted(at, edges), len(at))
                full = np.flatnonzero(cuts[1:] > cuts[:-1])
                if len(full):
                    sums[first + full] += np.add.reduceat(model.log_prob[bucket], cuts[full], axis=0, dtype=np.float64)
        lettered = np.add.reduceat((codes > 0).astype(np.int64), starts[:-1]) > 0
        if not model.languages:
            names += [UNKNOWN] * (b - a)
            scores.append(np.zeros(b - a))
            continue
        sums += model.log_prior
        best = sums.argmax(axis=1)
        posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
        scores.append(np.where(lettered, posterior, 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None,
                     lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``keep`` (default: all columns) with the predicted language and its probability, 0 to 1.

    The whole text counts, however long. A null text or one without letters is
    ``und`` with score 0, as is every text if the model knows no language.
    """
    keep = docs.columns if keep is None else keep
    source = docs.select(F.col(text).alias("__text"), *[F.col(c).alias(f"__{i}") for i, c in enumerate(keep)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = score_texts(batch.column(0).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names[1:], "__lang", "__score"])

    schema = StructType([*source.schema.fields[1:], StructField("__lang", StringType()), StructField("__score", DoubleType())])
    out = source.mapInArrow(run, schema)
    return out.select(*[F.col(f"__{i}").alias(c) for i, c in enumerate(keep)], F.col("__lang").alias(lang_name), F.col("__score").alias(score_name))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which the model never learns from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2
