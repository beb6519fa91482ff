"""Greedy one-to-one nearest-neighbour matching kernels for one block.

These run inside a Spark task on one block's rows (see
`incrementum.plans.matching`); they hold only ids and scores. Greedy matching
is sequential by nature - each pair removes a control from every later
choice - so the parallelism comes from the blocks, not from inside a kernel.
"""

from __future__ import annotations

import numpy as np


def caliper_greedy(
    treated_scores: np.ndarray,
    control_scores: np.ndarray,
    control_ids: np.ndarray,
    caliper: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Match treated rows, in the given order, to the nearest unused control.

    Each treated row takes the unused control with the smallest absolute
    score gap, ties to the smallest control id, when that gap is within the
    inclusive caliper; otherwise it is left unmatched and uses nothing.

    Controls are grouped by distinct score, each group a queue in id order.
    Two union-find forests give the nearest non-empty group on either side in
    near-constant time, so the cost is O((T + C) log C) rather than T x C.

    Returns (treated positions, control positions) of the pairs.
    """
    n_t = len(treated_scores)
    if n_t == 0 or len(control_scores) == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    order = np.lexsort((control_ids, control_scores))
    cs = np.asarray(control_scores, dtype=np.float64)[order]
    cid = np.asarray(control_ids)[order]
    values, start, counts = np.unique(cs, return_index=True, return_counts=True)
    m = len(values)
    head = start.astype(np.int64).tolist()
    end = (start + counts).astype(np.int64).tolist()
    vals = values.tolist()
    ids = cid.tolist()
    # left[k + 1] -> nearest non-empty group index <= k, shifted by one (0 = none)
    left = list(range(m + 1))
    # right[k] -> nearest non-empty group index >= k (m = none)
    right = list(range(m + 1))

    def find_left(k: int) -> int:
        x = k + 1
        root = x
        while left[root] != root:
            root = left[root]
        while left[x] != root:
            left[x], x = root, left[x]
        return root - 1

    def find_right(k: int) -> int:
        root = k
        while right[root] != root:
            root = right[root]
        while right[k] != root:
            right[k], k = root, right[k]
        return root

    positions = np.searchsorted(values, treated_scores, side="right") - 1
    t_out: list[int] = []
    c_out: list[int] = []
    inf = float("inf")
    for i in range(n_t):
        s = float(treated_scores[i])
        p = int(positions[i])
        lo = find_left(p) if p >= 0 else -1
        hi = find_right(p + 1)
        gl = s - vals[lo] if lo >= 0 else inf
        gr = vals[hi] - s if hi < m else inf
        if gl < gr:
            j, gap = lo, gl
        elif gr < gl:
            j, gap = hi, gr
        elif gl == inf:
            continue
        else:
            j = lo if ids[head[lo]] <= ids[head[hi]] else hi
            gap = gl
        if gap > caliper:
            continue
        t_out.append(i)
        c_out.append(int(order[head[j]]))
        head[j] += 1
        if head[j] == end[j]:
            left[j + 1] = j
            right[j] = j + 1
    return np.asarray(t_out, dtype=np.int64), np.asarray(c_out, dtype=np.int64)


def window_greedy(
    treated_j: np.ndarray,
    treated_scores: np.ndarray,
    cand_positions: list[np.ndarray],
    cand_scores: list[np.ndarray],
    caliper: float,
) -> list[tuple[int, int]]:
    """Sequential choice among fixed candidate positions (the demo matcher).

    For treated row i (in the given order), the candidates are control
    positions j-r .. j+r that exist; an unused one with the smallest absolute
    gap wins, ties to the lowest position, when the gap is within the caliper.
    Returns (treated index, control position) pairs.
    """
    used: set[int] = set()
    pairs: list[tuple[int, int]] = []
    for i in range(len(treated_j)):
        s = float(treated_scores[i])
        best_pos, best_gap = -1, float("inf")
        for pos, cs in sorted(zip(cand_positions[i].tolist(), cand_scores[i].tolist())):
            if pos in used:
                continue
            gap = abs(s - cs)
            if gap < best_gap:
                best_pos, best_gap = pos, gap
        if best_pos >= 0 and best_gap <= caliper:
            used.add(best_pos)
            pairs.append((i, best_pos))
    return pairs

