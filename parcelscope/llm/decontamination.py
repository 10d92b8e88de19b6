"""Find benchmark items inside documents, allowing for edits.

A document holds an item if some stretch of its text is within the item's
error budget in edit distance. An item with budget k is cut into k + 1
pieces: k edits can't touch them all, so at least one piece occurs unchanged
in every such stretch. One Aho-Corasick automaton finds all exact piece hits
in a single pass over a text, and Myers' bit-parallel distance verifies the
surroundings of each hit.

Short items must occur unchanged and as whole words, since ordinary text comes
close to them by chance.

Case and runs of white space don't count as differences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from parcelscope.llm.common import slices

LEAKS_TYPE = "array<struct<item_id:bigint,edits:int>>"


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str
    budget: int
    whole_words: bool = False  # only unchanged, and not inside longer words


def normal_form(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: Item) -> Iterator[tuple[int, str]]:
    """Offset and text of ``budget + 1`` pieces of near equal length."""
    n, parts = len(item.text), item.budget + 1
    for i in range(parts):
        yield i * n // parts, item.text[i * n // parts:(i + 1) * n // parts]


def closest_stretch(pattern: str, text: str) -> int:
    """Least edit distance between ``pattern`` and any stretch of ``text`` (Myers' bit vectors)."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, size
    best = size
    for c in text:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same
        right, left = down | ~(diagonal | up) & full, up & diagonal
        if right & top:
            distance += 1
        elif left & top:
            distance -= 1
            best = min(best, distance)
        right, left = right << 1 & full, left << 1 & full
        vertical = same | down
        up, down = left | ~(vertical | right) & full, right & vertical
    return best


def build_automaton(items: Iterable[Item]) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[Item, int]]] = {}
    for item in items:
        for offset, piece in pieces(item):
            found.setdefault(piece, []).append((item, offset))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    return automaton


def cuts_word(text: str, at: int) -> bool:
    """Whether the characters before and at ``at`` belong to one word."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def leaks_in(text: str | None, automaton: ahocorasick.Automaton) -> list[dict]:
    """Items that ``text`` holds within their budgets, with the least number of edits."""
    if not text:
        return []
    text = normal_form(text)
    spans: dict[Item, list[list[int]]] = {}
    short: set[int] = set()
    for end, (length, uses) in automaton.iter(text):
        for item, offset in uses:
            start = end + 1 - length - offset
            if item.whole_words:
                if not cuts_word(text, start) and not cuts_word(text, end + 1):
                    short.add(item.item_id)
                continue
            span = [max(0, start - item.budget), start + len(item.text) + item.budget]
            own = spans.setdefault(item, [])
            # Hits come in text order, so a span can only touch the latest ones; joined spans are read once.
            while own and span[0] <= own[-1][1]:
                last = own.pop()
                span = [min(span[0], last[0]), max(span[1], last[1])]
            own.append(span)
    leaks = [{"item_id": i, "edits": 0} for i in short]
    for item, own in spans.items():
        edits = min(closest_stretch(item.text, text[a:b]) for a, b in own)
        if edits <= item.budget:
            leaks.append({"item_id": item.item_id, "edits": edits})
    return sorted(leaks, key=lambda x: x["item_id"])


def mark_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40,
               block: int = 50_000, name: str = "leaks") -> DataFrame:
    """``docs`` with the benchmark items each text holds: array of ``item_id, edits``, empty for clean documents.

    Needs ``text``; other columns pass through. ``benchmark`` has ``item_id``
    and ``text``. An item's budget is ``error_rate`` times its length;
    items under ``min_chars`` characters must occur unchanged, as whole words.
    Null texts are clean; null and blank items are not looked for. The
    benchmark is matched in blocks of ``block`` items, so what is sent to the
    executors stays bounded. Documents are not shuffled.
    """
    usable = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    blocks = -(-usable.count() // block)
    numbered = usable.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))))
    columns = docs.columns
    out = docs.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(columns)], F.expr(f"cast(array() as {LEAKS_TYPE})").alias("__leaks"))
    for k in range(blocks):
        texts = [(r["item_id"], normal_form(r["text"])) for r in numbered.where(F.col("block") == k).collect()]
        items = [Item(i, t, int(len(t) * error_rate)) if len(t) >= min_chars else Item(i, t, 0, whole_words=True) for i, t in texts if t]
        out = _mark_block(out, items, columns.index("text"))
    return out.select(*[F.col(f"__{i}").alias(c) for i, c in enumerate(columns)], F.col("__leaks").alias(name))


def _mark_block(rows: DataFrame, items: list[Item], text_at: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(items)
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shared.value)
        for batch in slices(batches):
            texts, before = batch.column(text_at), batch.column(batch.num_columns - 1).to_pylist()
            found = [old + (leaks_in(t.as_py(), automaton) if shared.value else []) for t, old in zip(texts, before)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, leak)], batch.schema.names)

    # Only what the next select keeps is sent back.
    return rows.mapInArrow(run, StructType([StructField(f.name, f.dataType) for f in rows.schema.fields]))
