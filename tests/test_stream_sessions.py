"""Sessions merged piece by piece equal those of all readings at once."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tidepool.streaming.sessions import merge_sessions


def _sessions(times):
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= 3:
            found[-1] = (found[-1][0], t, found[-1][2] + 1)
        else:
            found.append((t, t, 1))
    return found


@given(st.lists(st.lists(st.integers(-20, 60), min_size=1), min_size=1))
def test_pieces_in_any_order_give_the_same_sessions(pieces):
    state = np.zeros((3, 0), np.int64)
    for piece in pieces:
        state = merge_sessions(state, np.array(piece, np.int64), 3)
    assert list(zip(*state.tolist())) == _sessions([t for piece in pieces for t in piece])
