import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from incrementum.operators.greedy_match import caliper_greedy, window_greedy


def brute_force_greedy(treated_scores, control_scores, control_ids, caliper):
    """The textbook O(T x C) greedy."""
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


def fast(t, c, ids, caliper):
    ti, ci = caliper_greedy(np.array(t, dtype=float), np.array(c, dtype=float), np.array(ids), caliper)
    return list(zip(ti.tolist(), ci.tolist()))


def test_hand_worked_ties_and_inclusive_caliper():
    # t1 = 0.125 ties between controls at 0 and 0.25 and takes the earlier id;
    # t2 = 0 then takes 0.25 at exactly the caliper; t3 = 5 finds nothing.
    assert fast([0.125, 0.0, 5.0], [0.0, 0.25], [1, 2], 0.25) == [(0, 0), (1, 1)]
    # With t2 first, it takes the control at 0 and t1 the one at 0.25.
    assert fast([0.0, 0.125], [0.0, 0.25], [1, 2], 0.25) == [(0, 0), (1, 1)]


def test_empty_sides():
    assert fast([], [1.0], [1], 0.1) == []
    assert fast([1.0], [], [], 0.1) == []


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(0, 12), min_size=0, max_size=25),
    st.lists(st.integers(0, 12), min_size=0, max_size=25),
    st.integers(0, 3),
    st.randoms(use_true_random=False),
)
def test_equals_brute_force(t, c, cal, rnd):
    t = [x / 4 for x in t]
    c = [x / 4 for x in c]
    ids = list(range(100, 100 + len(c)))
    rnd.shuffle(ids)
    caliper = cal / 4
    assert fast(t, c, ids, caliper) == brute_force_greedy(t, c, ids, caliper)


def test_window_picks_lowest_position_on_ties():
    # Five treated at 0 against eight controls at 0: j = 0 so only positions 0..3 exist.
    cand = [np.array([0, 1, 2, 3])] * 5
    scores = [np.zeros(4)] * 5
    pairs = window_greedy(np.zeros(5, dtype=int), np.zeros(5), cand, scores, 0.1)
    assert pairs == [(0, 0), (1, 1), (2, 2), (3, 3)]
