"""A hidden Markov model of words that scores texts by their probability.

Hidden states stand for kinds of text, such as languages: each has its own word
frequencies and its own odds of following another. They are learned by the
Baum-Welch method: every partition adds up the transitions and words that the current model
expects of its texts, Spark sums these, and the sums are the next model.

A state's word frequencies are kept as tilts: how many times more often than in all
texts a word appears in that state. The probability of a text is then that of its words by plain
frequency times a factor from the tilts, which the forward recursion
computes. Frequent words have tilts of their own. All others have exact counts as
well, but share tilts by hash, so that the model has one size however many words the corpus has.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from parcelscope.llm import shingles
from parcelscope.llm.common import slices, stored

SHARED_TILTS = 4096
# Token 0 is the end of a text; a word's token is its rank by frequency, or else one of the shared ones.
END = 0
Batches = Iterable[pa.RecordBatch]


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the 64-bit hashes of all their words, and where each text's words start and end."""
    for a, b in shingles._chunks(texts):
        raw = [x.as_buffer() if x.is_valid else b"" for x in texts[a:b]]
        starts, hashes = shingles.word_hashes(np.frombuffer(b" ".join(raw), np.uint8))
        yield hashes.view(np.int64), np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in raw)]))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``f``: how often every word occurs in the only column of ``texts``."""
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, _ in hashed_words(batch.column(0)):
                words, f = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(f)], names=["word", "f"])
    return texts.mapInArrow(run, "word bigint, f bigint").groupBy("word").agg(F.sum("f").alias("f"))


@dataclass
class Vocabulary:
    """Counts of the training texts: all tokens, distinct ones, and the most frequent words by hash."""

    total: int
    distinct: int
    words: np.ndarray  # hashes, ascending
    tokens: np.ndarray  # token of each
    counts: np.ndarray  # by token; zero for shared ones
    weights: np.ndarray  # by token: occurrences plus one for each word, and one for unknown words where tokens are shared

    def tokenize(self, hashes: np.ndarray) -> np.ndarray:
        shared = len(self.counts) - SHARED_TILTS + (hashes.view(np.uint64) % np.uint64(SHARED_TILTS)).astype(np.int32)
        if not len(self.words):
            return shared
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.tokens[place], shared).astype(np.int32)


def vocabulary(counts: DataFrame, texts: int, size: int) -> Vocabulary:
    totals = counts.agg(F.coalesce(F.sum("f"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("f"), "word").limit(size).toPandas()
    order = np.argsort(top["word"].to_numpy(np.int64))
    own = np.concatenate([[texts], top["f"].to_numpy(np.int64)])
    # What is left for the shared tokens: pmod matches the unsigned remainder, as their number is a power of two.
    shared = counts.groupBy(F.pmod("word", F.lit(SHARED_TILTS)).cast("int").alias("at")).agg(F.sum(F.col("f") + 1).alias("weight")).toPandas()
    rest = np.ones(SHARED_TILTS)
    rest[shared["at"].to_numpy(np.int64)] += shared["weight"].to_numpy(np.float64)
    np.subtract.at(rest, top["word"].to_numpy(np.int64) % SHARED_TILTS, top["f"].to_numpy(np.float64) + 1)
    return Vocabulary(totals["n"] + texts, totals["v"] + (texts > 0), top["word"].to_numpy(np.int64)[order], (order + 1).astype(np.int32),
                      np.concatenate([own, np.zeros(SHARED_TILTS, np.int64)]), np.concatenate([own + 1.0, rest]))


@dataclass
class Model:
    """``start`` has odds of the first state of a text, and of a later passage; ``tilt`` a row per token."""

    start: np.ndarray
    move: np.ndarray
    tilt: np.ndarray


def first_model(weights: np.ndarray, states: int, seed: int = 1) -> Model:
    """States that differ at random and tend to stay."""
    tilt = np.random.default_rng(seed).uniform(0.5, 1.5, (len(weights), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full((2, states), 1 / states), move, (tilt / (weights / weights.sum() @ tilt)).astype(np.float32))


def next_model(sums: np.ndarray, weights: np.ndarray, plain: float = 0.05) -> Model:
    """The model that expected counts speak for; a share ``plain`` of every state keeps to the frequencies of all texts."""
    states = sums.shape[1]
    seen, move, start = sums[:len(weights)], sums[len(weights):-2], sums[-2:]
    share = weights / weights.sum()
    tilt = (1 - plain) * seen / np.maximum(seen.sum(axis=0), 1e-9) / share[:, None]
    tilt = tilt + (1 - share @ tilt)  # the rest, about ``plain``, goes evenly
    return Model((start + 1) / (start + 1).sum(axis=1, keepdims=True), (move + 1 / states) / (move + 1 / states).sum(axis=1, keepdims=True), tilt.astype(np.float32))


def _passages(offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of consecutive passages of the sequences between ``offsets``, and the sequence of each."""
    lengths = np.diff(offsets)
    parts = -(-lengths // longest)
    owner = np.repeat(np.arange(len(lengths)), parts)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    return offsets[:-1][owner] + part * longest, np.minimum(lengths[owner] - part * longest, longest), owner


def forward(model: Model, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, odds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """State odds after each step, scaled to sum to one, and the scales; ``lengths`` descend, so the running passages come first."""
    odds, move = odds.astype(np.float32), model.move.astype(np.float32)
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    for t, n in enumerate(running):
        odds = (odds[:n] @ move if t else odds) * model.tilt[tokens[starts[:n] + t]]
        scale = odds.sum(axis=1)
        odds /= scale[:, None]
        yield odds, scale


def expected_counts(model: Model, tokens: np.ndarray, offsets: np.ndarray, longest: int = 128, together: int = 8192) -> np.ndarray:
    """Rows of expected counts by state: each token's, each state's moves, and first states of texts and of later passages."""
    states, size = len(model.move), len(model.tilt)
    move, sums = model.move.astype(np.float32), np.zeros((size + states + 2, states))
    every_start, every_length, owner = _passages(offsets, longest)
    is_later = every_start != offsets[:-1][owner]
    for a in range(0, len(owner), together):
        order = a + np.argsort(-every_length[a:a + together], kind="stable")
        starts, lengths, later = every_start[order], every_length[order], is_later[order]
        steps = list(forward(model, tokens, starts, lengths, model.start[later.astype(int)]))
        ahead, moves = np.zeros((0, states), np.float32), np.zeros((states, states))
        met, posterior = [], []
        for t in range(len(steps) - 1, -1, -1):
            odds, scale = steps[t]
            moves += odds[:len(ahead)].T @ ahead
            behind = np.ones_like(odds)
            behind[:len(ahead)] = ahead @ move.T
            met.append(tokens[starts[:len(odds)] + t])
            posterior.append(odds * behind)
            ahead = model.tilt[met[-1]] * behind / scale[:, None]
        begun = posterior[-1]
        met, posterior = np.concatenate(met), np.concatenate(posterior)
        for k in range(states):
            sums[:size, k] += np.bincount(met, posterior[:, k], size)
        sums[size:-2] += moves * model.move
        sums[-2:] += [begun[~later].sum(axis=0), begun[later].sum(axis=0)]
    return sums


def log_factors(model: Model, tokens: np.ndarray, offsets: np.ndarray, longest: int = 2048) -> np.ndarray:
    """Natural logarithm of the factor that the states give each text: exact, whatever its length.

    A long text is cut into passages that run side by side, the later ones from every state; the ends are then chained.
    """
    states, texts = len(model.move), len(offsets) - 1
    starts, lengths, owner = _passages(offsets, longest)
    is_later = starts != offsets[:-1][owner]
    first, later = np.flatnonzero(~is_later), np.repeat(np.flatnonzero(is_later), states)
    lines = np.concatenate([first, later])
    odds = np.concatenate([np.tile(model.start[0], (len(first), 1)), np.tile(model.move, (len(later) // states, 1))])
    order = np.argsort(-lengths[lines], kind="stable")
    ends, logs = np.zeros((len(lines), states)), np.zeros(len(lines))
    for after, scale in forward(model, tokens, starts[lines][order], lengths[lines][order], odds[order]):
        running = order[:len(after)]
        ends[running] = after
        logs[running] += np.log(scale)
    total, state = np.zeros(texts), np.zeros((texts, states))
    total[owner[first]], state[owner[first]] = logs[:len(first)], ends[:len(first)]
    for line in range(len(first), len(lines), states):
        text, passage = owner[lines[line]], slice(line, line + states)
        top = logs[passage].max()
        mixed = (state[text] * np.exp(logs[passage] - top)) @ ends[passage]
        total[text] += top + math.log(mixed.sum())
        state[text] = mixed / mixed.sum()
    return total


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and where each list starts and ends."""
    return column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))


def train(sequences: DataFrame, vocab: Vocabulary, states: int, rounds: int) -> Model:
    """Baum-Welch over the column ``tokens`` of all ``sequences``."""
    model = first_model(vocab.weights, states)
    names = [f"s{k}" for k in range(states)]
    height = len(vocab.weights) + states + 2
    for _ in range(rounds):
        def run(batches: Batches, model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((height, states))
            for batch in slices(batches):
                sums += expected_counts(model, *_flat(batch["tokens"]))
            seen = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(sums[seen, k]) for k in range(states))], names=["at", *names])
        found = (sequences.select("tokens").mapInArrow(run, "at int, " + ", ".join(f"{n} double" for n in names))
                 .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
        sums = np.zeros((height, states))
        sums[found["at"].to_numpy(np.int64)] = found[names].to_numpy(np.float64)
        model = next_model(sums, vocab.weights)
    return model


def tokenized(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``rows`` with ``tokens`` in place of ``text``, and ``rare``: hashes of the words that share their tokens."""
    others = [f for f in rows.schema if f.name != "text"]

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, rare = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            ends, rare_ends = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
            for hashes, places in hashed_words(batch["text"]):
                found = vocab.tokenize(hashes)
                shared = found >= len(vocab.counts) - SHARED_TILTS
                tokens.append(np.insert(found, places[1:], END))
                rare.append(hashes[shared])
                ends.append(ends[-1][-1] + places[1:] + np.arange(1, len(places)))
                rare_ends.append(rare_ends[-1][-1] + np.append(0, np.cumsum(shared))[places[1:]])
            lists = [pa.ListArray.from_arrays(np.concatenate(at).astype(np.int32), pa.array(np.concatenate(values))) for at, values in ((ends, tokens), (rare_ends, rare))]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), *lists], names=[*(f.name for f in others), "tokens", "rare"])
    return rows.mapInArrow(run, StructType([*others]).add("tokens", ArrayType(IntegerType())).add("rare", ArrayType(LongType())))


def _scored(rows: DataFrame, vocab: Vocabulary, model: Model) -> DataFrame:
    """``rows`` with ``n_tokens``, ``own_known`` and ``own_log`` (from words with tokens of their own) and ``factor`` in place of ``tokens``."""
    others = [f for f in rows.schema if f.name != "tokens"]
    known, logs = vocab.counts > 0, np.log10(vocab.counts + 1.0)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, offsets = _flat(batch["tokens"])
            new = {"n_tokens": np.diff(offsets), "own_known": np.add.reduceat(known[tokens].astype(np.int64), offsets[:-1]),
                   "own_log": np.add.reduceat(logs[tokens], offsets[:-1]), "factor": log_factors(model, tokens, offsets) / math.log(10)}
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), *map(pa.array, new.values())], names=[*(f.name for f in others), *new])
    return rows.mapInArrow(run, StructType([*others]).add("n_tokens", "long").add("own_known", "long").add("own_log", "double").add("factor", "double"))


def score_texts(docs: DataFrame, held_out: Column, keep: list[str], text: str = "text", states: int = 8, rounds: int = 6, own_tilts: int = 1 << 16) -> DataFrame:
    """The columns ``keep`` and ``held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows that aren't ``held_out``. A text's tokens are its
    words, A-Z counting as a-z, and one end; ``n_known`` of them occur in training texts.
    ``score`` is the log10 probability of the text by the model, ``base_score`` that by word frequencies
    with one added to each. Null and empty texts consist of their end. A null
    ``held_out`` counts as false. Without training texts all words are unknown. Repeated rows each count and return.
    """
    names = [f"kept_{i}" for i in range(len(keep))]
    rows = docs.select(F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"), *(F.col(k).alias(n) for k, n in zip(keep, names)))
    learned = rows.where(~F.col("held_out"))
    counts = stored(count_words(learned.select("text")), "word-counts")
    vocab = vocabulary(counts, learned.count(), own_tilts)
    # Rows are numbered once and kept, since the given ids may repeat.
    sequences = stored(tokenized(rows.withColumn("row", F.monotonically_increasing_id()), vocab), "token-sequences")
    model = train(sequences.where(~F.col("held_out")), vocab, states, rounds)

    rare = (sequences.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("f") + 1)).alias("rare_log")))
    scored = _scored(sequences.drop("rare"), vocab, model).join(rare, "row", "left")
    logs = F.col("own_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.select(*(F.col(n).alias(k) for k, n in zip(keep, names)), "held_out", "n_tokens",
                         (F.col("own_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocab.total).cast("bigint").alias("train_tokens"),
                         (logs - F.col("n_tokens") * math.log10(vocab.total + vocab.distinct + 1)).alias("base_score"),
                         (logs - F.col("n_tokens") * math.log10(vocab.weights.sum()) + F.col("factor")).alias("score"))
