"""WGS-84 ellipsoidal distance between two points.

Vincenty's inverse formula, vectorised with NumPy over Arrow batches in a
pandas UDF. The iteration cannot be written as a compact native expression:
unrolled into projections, every predicate that mentions the distance is
rewritten through all of the unrolled steps and the expression grows
geometrically, and as a higher-order ``aggregate`` it runs interpreted at
hundreds of microseconds per row. The batched form costs about a
microsecond per row, is pruned when the distance is not selected and keeps
predicates on the distance cheap.

Points are in degrees. The result is NULL when a coordinate is NULL or NaN
or a latitude lies outside [-90, 90]; identical points give 0. Where the
longitude iteration does not settle (within about half a degree of the
antipode) the starting azimuth is found by bisection instead: the longitude
that a geodesic reaches grows with it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WGS84_A = 6378137.0                 # semi-major axis, metres
WGS84_F = 1 / 298.257223563         # flattening
WGS84_B = (1 - WGS84_F) * WGS84_A   # semi-minor axis, metres
MAX_ITERATIONS = 200
TOLERANCE = 1e-12


def _arc_km(sigma: np.ndarray, c2a: np.ndarray, c2sm: np.ndarray) -> np.ndarray:
    """Length of the arc ``sigma`` of a geodesic; ``c2a`` is the squared cosine of its azimuth at the equator."""
    ss, cs = np.sin(sigma), np.cos(sigma)
    u_sq = c2a * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                                - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return WGS84_B * big_a * (sigma - d_sigma) / 1000.0


def _near_antipode_km(u1: np.ndarray, u2: np.ndarray, big_l: np.ndarray) -> np.ndarray:
    """Distances between reduced latitudes ``u1`` and ``u2`` by bisection on the starting azimuth."""
    f = WGS84_F
    turn = np.abs(np.remainder(big_l + np.pi, 2 * np.pi) - np.pi)
    # By symmetry the start can be the point further from the equator, in the south.
    start, end = np.where(np.abs(u1) >= np.abs(u2), u1, u2), np.where(np.abs(u1) >= np.abs(u2), u2, u1)
    end = np.where(start > 0, -end, end)
    start = -np.abs(start)
    low, high = np.zeros_like(turn), np.full_like(turn, np.pi)
    for _ in range(60):
        azimuth = (low + high) / 2
        north = np.cos(azimuth) * np.cos(start)
        sa = np.sin(azimuth) * np.cos(start)
        north_end = np.sqrt(np.maximum(north ** 2 + np.cos(end) ** 2 - np.cos(start) ** 2, 0.0))
        sigma1, sigma2 = np.arctan2(np.sin(start), north), np.arctan2(np.sin(end), north_end)
        sigma, c2a, c2sm = sigma2 - sigma1, 1 - sa * sa, np.cos(sigma1 + sigma2)
        on_sphere = np.arctan2(sa * np.sin(end), north_end) - np.arctan2(sa * np.sin(start), north)
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        reached = on_sphere - (1 - c) * f * sa * (sigma + c * np.sin(sigma) * (c2sm + c * np.cos(sigma) * (-1 + 2 * c2sm * c2sm)))
        low, high = np.where(reached < turn, azimuth, low), np.where(reached < turn, high, azimuth)
    return _arc_km(sigma, c2a, c2sm)


def vincenty_km(lat1: np.ndarray, lng1: np.ndarray, lat2: np.ndarray, lng2: np.ndarray) -> np.ndarray:
    """Distances in km for arrays of points; NaN where an input is invalid."""
    f = WGS84_F
    valid = ~(np.isnan(lat1) | np.isnan(lng1) | np.isnan(lat2) | np.isnan(lng2))
    valid &= (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90)
    phi1, phi2 = np.radians(np.where(valid, lat1, 0.0)), np.radians(np.where(valid, lat2, 0.0))
    big_l = np.radians(np.where(valid, lng2, 0.0) - np.where(valid, lng1, 0.0))
    u1, u2 = np.arctan((1 - f) * np.tan(phi1)), np.arctan((1 - f) * np.tan(phi2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    lam = big_l.copy()
    active = np.ones(lam.shape, dtype=bool)
    # Terms of the last longitude each point was updated from.
    ss, cs, sigma, c2a, c2sm = (np.zeros_like(lam) for _ in range(5))
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(MAX_ITERATIONS):
            sl, cl = np.sin(lam), np.cos(lam)
            t_ss = np.sqrt((cu2 * sl) * (cu2 * sl) + (cu1 * su2 - su1 * cu2 * cl) * (cu1 * su2 - su1 * cu2 * cl))
            t_cs = su1 * su2 + cu1 * cu2 * cl
            t_sigma = np.arctan2(t_ss, t_cs)
            sa = np.where(t_ss > 0, cu1 * cu2 * sl / np.where(t_ss > 0, t_ss, 1.0), 0.0)
            t_c2a = 1.0 - sa * sa
            t_c2sm = np.where(t_c2a != 0, t_cs - 2.0 * su1 * su2 / np.where(t_c2a != 0, t_c2a, 1.0), 0.0)
            c = f / 16 * t_c2a * (4 + f * (4 - 3 * t_c2a))
            nxt = big_l + (1 - c) * f * sa * (t_sigma + c * t_ss * (t_c2sm + c * t_cs * (-1 + 2 * t_c2sm * t_c2sm)))
            for held, fresh in ((ss, t_ss), (cs, t_cs), (sigma, t_sigma), (c2a, t_c2a), (c2sm, t_c2sm)):
                np.copyto(held, fresh, where=active)
            step = np.abs(nxt - lam)
            lam = np.where(active, nxt, lam)
            active &= step >= TOLERANCE
            if not active.any():
                break
        ellipsoid = _arc_km(sigma, c2a, c2sm)
    if active.any():
        ellipsoid[active] = _near_antipode_km(u1[active], u2[active], big_l[active])
    out = np.where(ss == 0, np.where(active, ellipsoid, 0.0), ellipsoid)
    return np.where(valid, out, np.nan)


@F.pandas_udf(T.DoubleType())
def _geodesic_udf(lat1: pd.Series, lng1: pd.Series, lat2: pd.Series, lng2: pd.Series) -> pd.Series:
    arrays = [s.to_numpy(dtype="float64", na_value=np.nan) for s in (lat1, lng1, lat2, lng2)]
    km = vincenty_km(*arrays)
    return pd.Series(km).where(~np.isnan(km), None)


def geodesic_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Ellipsoidal distance in km between two points given in degrees."""
    return _geodesic_udf(lat1.cast("double"), lng1.cast("double"), lat2.cast("double"), lng2.cast("double"))


def with_geodesic_km(df: DataFrame, lat1: str, lng1: str, lat2: str, lng2: str,
                     out: str = "distance_km") -> DataFrame:
    """Add ``out``: the ellipsoidal distance in km between two points in degrees."""
    return df.withColumn(out, geodesic_km(F.col(lat1), F.col(lng1), F.col(lat2), F.col(lng2)))


def geodesic_km_reference(lat1: float, lng1: float, lat2: float, lng2: float) -> float | None:
    """The same formula in plain Python, for checking single values."""
    if None in (lat1, lng1, lat2, lng2) or abs(lat1) > 90 or abs(lat2) > 90:
        return None
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = math.radians(lng2 - lng1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < TOLERANCE:
            break
    u_sq = c2a * (a * a - b * b) / (b * b)
    aa = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    bb = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = bb * ss * (c2sm + bb / 4 * (cs * (-1 + 2 * c2sm * c2sm) - bb / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * aa * (sigma - ds) / 1000.0
