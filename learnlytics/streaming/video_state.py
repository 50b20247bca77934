"""Effective playback time: seconds spent on parts of a video that weren't watched before.

The state of one user, courseware and video is its watched ranges (disjoint closed
ranges sorted by start) and its effective seconds.  Each micro-batch's events of the key
are applied in order of ``ps, pe, ts, te``: an event earns ``seconds * new div (pe - ps)``,
where ``new`` is the part of its range not watched before, and its range is merged in.
Ranges that overlap or touch merge; an empty range earns nothing.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

# The state function runs in Python workers; sending this module's code with
# it means workers need only pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Output and state layouts of the per-video state function.
OUTPUT_SCHEMA = "userid int, cwareid int, videoid int, effecttime bigint"
STATE_SCHEMA = "ps array<int>, pe array<int>, effecttime bigint"


def watch(starts: list[int], ends: list[int], ps: int, pe: int) -> int:
    """Merge ``[ps, pe]`` into the sorted ranges and return how much of it is new; only ranges it meets are read."""
    first, last = bisect_left(ends, ps), bisect_right(starts, pe)
    met = range(first, last)
    new = pe - ps - sum(min(pe, ends[k]) - max(ps, starts[k]) for k in met)
    start, end = min([ps, *starts[first:last][:1]]), max([pe, *ends[first:last][-1:]])
    starts[first:last], ends[first:last] = [start], [end]
    return new


def update_video(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function for ``applyInPandasWithState`` grouped by ``userid, cwareid, videoid``."""
    starts, ends, effect = state.get if state.exists else ([], [], 0)
    starts, ends = list(starts), list(ends)
    events = pd.concat(list(chunks), ignore_index=True).sort_values(["ps", "pe", "ts", "te"], kind="mergesort")
    for ps, pe, ts, te in events[["ps", "pe", "ts", "te"]].astype(int).itertuples(index=False, name=None):
        new = watch(starts, ends, ps, pe)
        effect += (te - ts) // 1000 * new // (pe - ps) if pe > ps else 0
    state.update((starts, ends, effect))
    yield pd.DataFrame({"userid": [key[0]], "cwareid": [key[1]], "videoid": [key[2]], "effecttime": [effect]})
