"""Ellipsoidal distance on WGS-84.

Vincenty's inverse formula (1975) iterates until the longitude difference on
the auxiliary sphere converges, a data-dependent loop that Spark's built-in
expressions cannot express without unrolling it into a very large plan.  It
runs as an Arrow-batched pandas UDF over whole column batches with NumPy, so
each batch iterates only while some of its rows have not converged.  Pairs
that have not converged after ``MAX_ITERATIONS`` (nearly antipodal points)
fall back to the great-circle distance on a sphere of the mean Earth radius,
which is within about 0.5% of the geodesic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from chargeguard.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
# Mean Earth radius in km (IUGG), used only by the non-convergent fallback.
MEAN_RADIUS_KM = 6371.0088

MAX_ITERATIONS = 200
TOLERANCE = 1e-12


def vincenty_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Geodesic km between arrays of points; NaN where an input is missing or
    out of range (|lat| > 90 or |lon| > 180); 0 for equal points."""
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    n = lat1.shape[0]
    out = np.full(n, np.nan)
    ok = (
        (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90) & (np.abs(lon1) <= 180) & (np.abs(lon2) <= 180)
    )
    if not ok.any():
        return out
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    p1, p2 = np.radians(lat1[ok]), np.radians(lat2[ok])
    big_l = np.radians(np.mod(lon2[ok] - lon1[ok] + 180.0, 360.0) - 180.0)
    u1 = np.arctan((1 - f) * np.tan(p1))
    u2 = np.arctan((1 - f) * np.tan(p2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    m = lam.shape[0]
    ss = np.zeros(m)
    cs = np.ones(m)
    sig = np.zeros(m)
    c2a = np.ones(m)
    c2sm = np.zeros(m)
    active = np.ones(m, dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(MAX_ITERATIONS):
            idx = np.nonzero(active)[0]
            if idx.size == 0:
                break
            lm = lam[idx]
            sl, cl = np.sin(lm), np.cos(lm)
            s_s = np.sqrt((cu2[idx] * sl) ** 2 + (cu1[idx] * su2[idx] - su1[idx] * cu2[idx] * cl) ** 2)
            c_s = su1[idx] * su2[idx] + cu1[idx] * cu2[idx] * cl
            sg = np.arctan2(s_s, c_s)
            sa = np.where(s_s == 0, 0.0, cu1[idx] * cu2[idx] * sl / np.where(s_s == 0, 1.0, s_s))
            ca = 1 - sa * sa
            cm = np.where(ca == 0, 0.0, c_s - 2 * su1[idx] * su2[idx] / np.where(ca == 0, 1.0, ca))
            cc = f / 16 * ca * (4 + f * (4 - 3 * ca))
            nxt = big_l[idx] + (1 - cc) * f * sa * (
                sg + cc * s_s * (cm + cc * c_s * (-1 + 2 * cm * cm))
            )
            ss[idx], cs[idx], sig[idx], c2a[idx], c2sm[idx] = s_s, c_s, sg, ca, cm
            done = (np.abs(nxt - lm) < TOLERANCE) | (s_s == 0)
            lam[idx] = np.where(s_s == 0, lm, nxt)
            active[idx[done]] = False
        usq = c2a * (a * a - b * b) / (b * b)
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        dsig = big_b * ss * (
            c2sm
            + big_b
            / 4
            * (cs * (-1 + 2 * c2sm * c2sm) - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm))
        )
        km = b * big_a * (sig - dsig) / 1000.0
        hav = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(big_l / 2) ** 2
        sphere = 2 * MEAN_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, hav)))
    km = np.where(active, sphere, km)
    km = np.where(ss == 0, 0.0, km)
    out[ok] = km
    return out


@F.pandas_udf(T.DoubleType())
def _geodesic_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_km(lat1, lon1, lat2, lon2))


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """km between two points on WGS-84; NULL if a coordinate is missing or out
    of range (|lat| > 90 or |lon| > 180); 0 for identical points."""
    valid = (
        (F.abs(lat1) <= 90.0) & (F.abs(lon1) <= 180.0) & (F.abs(lat2) <= 90.0) & (F.abs(lon2) <= 180.0)
    )
    return F.when(valid, _geodesic_udf(lat1, lon1, lat2, lon2))
