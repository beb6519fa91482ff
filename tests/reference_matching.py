"""Plain-Python statements of the matchers, for checking the Spark jobs on small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

SEG = ["channel", "audience_type", "country"]


def brute_force_greedy(treated_scores, control_scores, control_ids, caliper):
    """The textbook O(T x C) greedy: nearest unused control, ties to the smallest id."""
    used = np.zeros(len(control_scores), dtype=bool)
    pairs = []
    for i, s in enumerate(treated_scores):
        best, best_gap, best_id = -1, float("inf"), None
        for j, c in enumerate(control_scores):
            if used[j]:
                continue
            gap = abs(float(s) - float(c))
            if gap < best_gap or (gap == best_gap and control_ids[j] < best_id):
                best, best_gap, best_id = j, gap, control_ids[j]
        if best >= 0 and best_gap <= caliper:
            used[best] = True
            pairs.append((i, best))
    return pairs


def fixed_score(df: pd.DataFrame) -> pd.Series:
    return (df["n_prior_purchases"].fillna(0) * 64 + df["days_since_last_visit"].fillna(0)) / 256.0


def _sort_treated(t: pd.DataFrame) -> pd.DataFrame:
    return t.sort_values(["user_id", *SEG], na_position="first", kind="mergesort").reset_index(drop=True)


def _block(t: pd.DataFrame, c: pd.DataFrame, caliper: float) -> set[tuple]:
    t = _sort_treated(t)
    pairs = brute_force_greedy(t["score"].tolist(), c["score"].tolist(), c["user_id"].tolist(), caliper)
    out = set()
    for i, j in pairs:
        r = t.iloc[i]
        out.add((int(r["user_id"]), r["channel"], r["audience_type"], r["country"], int(c.iloc[j]["user_id"])))
    return out


def stratified(psm: pd.DataFrame, caliper=0.01, min_per_arm=10, shards=None) -> set[tuple]:
    """Pairs of stratified matching; a `score` column, when present, is used instead of the fixed score."""
    if "score" not in psm.columns:
        psm = psm.assign(score=fixed_score(psm))
    t_all = psm[psm["treatment"] == 1]
    c_all = psm[psm["treatment"] == 0]
    out = set()
    for key, t in t_all.groupby(SEG, dropna=False):
        country = key[2]
        if country is None or (isinstance(country, float) and np.isnan(country)):
            continue
        c = c_all[c_all["country"] == country]
        if len(t) < min_per_arm or len(c) < min_per_arm:
            continue
        if shards:
            for k in range(shards):
                out |= _block(t[t["user_id"] % shards == k], c[c["user_id"] % shards == k], caliper)
        else:
            out |= _block(t, c, caliper)
    return out


def exclusive(psm: pd.DataFrame, caliper=0.01, min_per_arm=10) -> set[tuple]:
    if "score" not in psm.columns:
        psm = psm.assign(score=fixed_score(psm))
    t_all = psm[psm["treatment"] == 1]
    c_all = psm[psm["treatment"] == 0]
    out = set()
    for country, t in t_all.groupby("country"):
        c = c_all[c_all["country"] == country]
        if len(t) < min_per_arm or len(c) < min_per_arm:
            continue
        out |= _block(t, c, caliper)
    return out


def global_match(psm: pd.DataFrame, caliper=0.01) -> set[tuple]:
    if "score" not in psm.columns:
        psm = psm.assign(score=fixed_score(psm))
    return _block(psm[psm["treatment"] == 1], psm[psm["treatment"] == 0], caliper)


def windowed(sample: pd.DataFrame, psm: pd.DataFrame, caliper=0.10, radius=3) -> set[tuple]:
    """The seven-neighbour matcher: sorted controls, candidates j-r..j+r, lowest position on ties."""
    psm = psm.assign(score=fixed_score(psm))
    c = psm[psm["treatment"] == 0].sort_values(["score", "user_id"]).reset_index(drop=True)
    cs = c["score"].to_numpy()
    t = sample.merge(psm[psm["treatment"] == 1], on=["user_id", *SEG]).sort_values("sample_rank")
    used, out = set(), set()
    for _, r in t.iterrows():
        j = int(np.searchsorted(cs, r["score"], side="left"))
        best, best_gap = -1, float("inf")
        for pos in range(max(0, j - radius), min(len(cs), j + radius + 1)):
            if pos in used:
                continue
            gap = abs(r["score"] - cs[pos])
            if gap < best_gap:
                best, best_gap = pos, gap
        if best >= 0 and best_gap <= caliper:
            used.add(best)
            out.add((int(r["user_id"]), r["channel"], r["audience_type"], r["country"], int(c.iloc[best]["user_id"])))
    return out
