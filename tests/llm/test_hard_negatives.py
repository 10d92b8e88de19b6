from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from parcelscope.llm import hard_negatives as hn

KIND = "id bigint, v array<double>, label int, vector string, block int"


def brute_force(rows, every, positives=5, negatives=5, band=(80, 100), scale=256):
    rows = {(i, lab, tuple(math.floor(scale * x) for x in v)) for i, v, lab in rows
            if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, lab, v in sorted(rows):
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, pid, _ in [s for s in scored if s[2] == lab][:positives]:
            fit = [s for s in scored if s[2] != lab and band[0] * -p <= 100 * -s[0] <= band[1] * -p]
            out += [(a, pid, r, i, -p, -n) for r, (n, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def test_equals_comparing_all_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    points = [(i, [float(x) for x in centres[i % 6] + 0.4 * rng.normal(size=12)], int(i % 6 % 4)) for i in range(900)]
    points += [(1000 + i, points[7][1], i % 3) for i in range(150)]  # equal vectors: ties
    odd = [(2000, None, 1), (2010, points[0][1], None), (2020, [float("nan")] * 12, 1), (2030, [None] + [1.0] * 11, 1), (2040, [float("inf")] * 12, 2), (2050, [0.0] * 12, 2)]
    rows = points + odd
    df = spark.createDataFrame([(*r, "clash", 7) for r in rows + points[:40]], KIND)
    for every, options in ((30, {}), (50, {"positives": 2, "negatives": 9, "band": (60, 95)})):
        got = sorted(tuple(r) for r in hn.mine_hard_negatives(df, "id", "v", "label", F.col("id") % every == 0, block_rows=60, **options).collect())
        assert got == brute_force(rows, every, **options) and len(got) > 50


def test_zone_maps_leave_blocks_out(spark):
    rng = np.random.default_rng(6)
    centres = np.eye(8) * 2
    rows = [(i, [float(x) for x in centres[i % 8] + 0.02 * rng.normal(size=8)], 0) for i in range(1600)]
    blocks = hn.Blocks(hn.usable_rows(spark.createDataFrame(rows, "id int, v array<double>, label int"), "id", "v", "label", 256), 100)
    seekers = hn.usable_rows(spark.createDataFrame(rows[:16], "id int, v array<double>, label int"), "id", "v", "label", 256)
    seekers = seekers.select("id", "label", F.col("vector").cast("array<int>").alias("vector"), F.array(F.lit(200000).cast("bigint")).alias("lows"), F.array(F.lit(1 << 40)).alias("highs"))
    chosen = seekers.mapInArrow(hn._choose(blocks.zones, 8, True, False), "id bigint, label bigint, vector array<int>, lows array<bigint>, highs array<bigint>, blocks array<int>")
    assert len(blocks.zones["block"]) >= 12
    assert max(len(r["blocks"]) for r in chosen.collect()) <= 4


def test_empty_tables(spark):
    df = spark.createDataFrame([], KIND)
    assert hn.mine_hard_negatives(df, "id", "v", "label", F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1, "", 0)], KIND)
    assert hn.mine_hard_negatives(alone, "id", "v", "label", F.lit(True)).count() == 0


def test_curve_visits_neighbouring_cells():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    places = hn.hilbert_order(points, 3)
    assert sorted(places) == list(range(512))
    path = points[np.argsort(places)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
