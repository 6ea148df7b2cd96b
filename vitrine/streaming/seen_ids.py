"""Dropping redelivered messages with a state of id ranges.

A log numbers its messages in a row, so the ids seen so far are a few ranges.  The streaming
state keeps these ranges per block of ids, and grows with the gaps in the log, not with its
messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids of one state entry; also the most messages that one call handles in a micro-batch, copies aside.
BLOCK_IDS = 1 << 14
STATE = "starts array<bigint>, ends array<bigint>"
#: Stands for a missing id in the state.
NO_ID = -(1 << 63)


def _unseen(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of the first of each id that no range start..end holds."""
    _, first = np.unique(ids, return_index=True)
    first.sort()
    if not len(starts):
        return first
    at = np.searchsorted(starts, ids[first], side="right") - 1
    return first[(at < 0) | (ids[first] > ends[at])]


def merged(starts: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with further ids; neighbouring ranges become one."""
    starts, ends = np.concatenate([starts, ids]), np.concatenate([ends, ids])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1] + 1
    first = np.flatnonzero(opens)
    return starts[first], np.maximum.reduceat(ends, first) if len(first) else ends


def _drop_seen(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
    for chunk in chunks:
        ids = chunk["msg_id"].astype("Int64").fillna(NO_ID).to_numpy(dtype=np.int64)
        new = _unseen(ids, starts, ends)
        starts, ends = merged(starts, ends, ids[new])
        yield chunk.iloc[new].drop(columns="id_block")
    state.update((starts.tolist(), ends.tolist()))


def drop_redelivered(messages: DataFrame) -> DataFrame:
    """Each message of a stream once by its ``msg_id``, however late a copy comes.

    Of copies the first to arrive stays.  All messages without an id count as copies of one.
    """
    blocks = messages.withColumn("id_block", F.floor(F.col("msg_id") / BLOCK_IDS))
    return blocks.groupBy("id_block").applyInPandasWithState(_drop_seen, messages.schema, STATE, "append", "NoTimeout")
