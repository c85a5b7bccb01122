"""Keyed-state stream operators built on ``applyInPandasWithState``.

Each operator keeps a small state per key: the waiting row of a once-pairing,
a running total and the time of the last record, the counters of count windows,
or the unfinished group of a shard.  The state store is checkpointed with the
query, so a restart resumes with the state as the last committed batch left it.
Within a batch a key's rows may arrive in several chunks and in any order;
each function gathers them and sorts by the stream order first.  Across batches
the source must deliver rows in that order, as a topic partition does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ARRIVAL = ["arrival_ts", "topic_partition", "msg_offset"]


def _gather(pdfs: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(list(order), kind="stable")


# ---------------------------------------------------------------------------
# once-pairing of two sides


PAIR_OUTPUT = "user_id bigint, order_time timestamp, order_product_ids string, pay_time timestamp, pay_product_ids string"
PAIR_STATE = "side int, ts timestamp, ids string"
PAIR_ORDER = ["ts", "session_id", "page_id", "side", "ids"]


def _pair(key, pdfs, state: GroupState):
    rows = _gather(pdfs, PAIR_ORDER)
    waiting = state.get if state.exists else None
    out = []
    for side, ts, ids in zip(rows.get("side", []), rows.get("ts", []), rows.get("ids", [])):
        if waiting is not None and waiting[0] != side:
            a, b = (waiting, (side, ts, ids)) if waiting[0] == 0 else ((side, ts, ids), waiting)
            out.append((key[0], a[1], a[2], b[1], b[2]))
            waiting = None
        else:
            waiting = (int(side), ts, ids)
    if waiting is None:
        if state.exists:
            state.remove()
    else:
        state.update(waiting)
    yield pd.DataFrame(out, columns=["user_id", "order_time", "order_product_ids", "pay_time", "pay_product_ids"])


def pair_stream(events: DataFrame) -> DataFrame:
    """Orders (side 0) paired once with payments (side 1) per user as they arrive."""
    return events.groupBy("user_id").applyInPandasWithState(_pair, PAIR_OUTPUT, PAIR_STATE, "append", GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------------------
# per-viewer totals from a seed, restarting after an idle gap


SEEDED_OUTPUT = "topic_partition int, msg_offset bigint, username string, total bigint"
SEEDED_STATE = "total bigint, last_ts timestamp"


def seeded_totals_stream(reports: DataFrame, ttl_seconds: int = 10) -> DataFrame:
    """Running counts per viewer starting from ``seed``; a gap above ``ttl_seconds``
    of event time restarts the count from zero.  ``reports`` carries a ``seed``
    column (0 when none), joined from the static seed table."""
    gap = pd.Timedelta(seconds=ttl_seconds)

    def step(key, pdfs, state: GroupState):
        rows = _gather(pdfs, ARRIVAL)
        total, last = state.get if state.exists else (None, None)
        out = []
        for tp, off, ts, seed in zip(rows.get("topic_partition", []), rows.get("msg_offset", []), rows.get("ts", []), rows.get("seed", [])):
            if total is None:
                total = int(seed)
            elif ts - last > gap:
                total = 0
            total += 1
            last = ts
            out.append((tp, off, key[0], total))
        if total is not None:
            state.update((total, last))
        yield pd.DataFrame(out, columns=["topic_partition", "msg_offset", "username", "total"])

    return reports.groupBy("username").applyInPandasWithState(step, SEEDED_OUTPUT, SEEDED_STATE, "append", GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------------------
# per-user page metrics: running sum, count windows


PAGE_OUTPUT = (
    "topic_partition int, msg_offset bigint, user_id string, row_no bigint, running_sum bigint, "
    "window_sum bigint, group_no bigint, group_sum bigint"
)
PAGE_STATE = "row_no bigint, running_sum bigint, recent array<bigint>, group_sum bigint"


def page_metrics_stream(pages: DataFrame, n: int = 3, size: int = 5, slide: int = 3) -> DataFrame:
    """Per page log: its number and the running stay sum; on every ``slide``-th log
    the sum of the last ``size``; on every ``n``-th log the finished group's sum."""

    def step(key, pdfs, state: GroupState):
        rows = _gather(pdfs, ARRIVAL)
        row_no, running, recent, group_sum = state.get if state.exists else (0, 0, [], 0)
        recent = list(recent)
        out = []
        for tp, off, stay in zip(rows.get("topic_partition", []), rows.get("msg_offset", []), rows.get("stay", [])):
            row_no += 1
            running += int(stay)
            recent = (recent + [int(stay)])[-size:]
            group_sum += int(stay)
            window_sum = sum(recent) if row_no % slide == 0 else None
            group_no, finished = None, None
            if row_no % n == 0:
                group_no, finished, group_sum = row_no // n, group_sum, 0
            out.append((tp, off, key[0], row_no, running, window_sum, group_no, finished))
        if row_no:
            state.update((row_no, running, recent, group_sum))
        yield pd.DataFrame(
            out,
            columns=["topic_partition", "msg_offset", "user_id", "row_no", "running_sum", "window_sum", "group_no", "group_sum"],
        ).astype({"window_sum": "Int64", "group_no": "Int64", "group_sum": "Int64"})

    return pages.groupBy("user_id").applyInPandasWithState(step, PAGE_OUTPUT, PAGE_STATE, "append", GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------------------
# groups of n per shard


BUFFER_OUTPUT = "topic_partition int, group_no bigint, first_offset bigint, last_offset bigint, values array<string>"
BUFFER_STATE = "next_group bigint, offsets array<bigint>, values array<string>"


def buffered_stream(records: DataFrame, n: int = 2) -> DataFrame:
    """Each shard's messages in offset order, emitted in complete groups of ``n``;
    the unfinished group stays in state across batches and restarts."""

    def step(key, pdfs, state: GroupState):
        rows = _gather(pdfs, ["msg_offset", "arrival_ts"])
        group, offsets, values = state.get if state.exists else (0, [], [])
        offsets, values = list(offsets), list(values)
        out = []
        for off, val in zip(rows.get("msg_offset", []), rows.get("msg_value", [])):
            offsets.append(int(off))
            values.append(val)
            if len(offsets) == n:
                out.append((key[0], group, offsets[0], offsets[-1], values))
                group, offsets, values = group + 1, [], []
        state.update((group, offsets, values))
        yield pd.DataFrame(out, columns=["topic_partition", "group_no", "first_offset", "last_offset", "values"])

    return records.groupBy("topic_partition").applyInPandasWithState(step, BUFFER_OUTPUT, BUFFER_STATE, "append", GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------------------
# per-user page history


HISTORY_OUTPUT = "topic_partition int, msg_offset bigint, user_id string, history string"
HISTORY_STATE = "history string"


def history_stream(pages: DataFrame, sep: str = " and ") -> DataFrame:
    """After every page log, the user's whole page history so far (oldest first).

    The state holds the joined text and grows with every log; it never expires.
    """

    def step(key, pdfs, state: GroupState):
        rows = _gather(pdfs, ARRIVAL)
        history = state.get[0] if state.exists else None
        out = []
        for tp, off, page in zip(rows.get("topic_partition", []), rows.get("msg_offset", []), rows.get("page", [])):
            text = "null" if page is None or (isinstance(page, float) and pd.isna(page)) else str(page)
            history = text if history is None else history + sep + text
            out.append((tp, off, key[0], history))
        if history is not None:
            state.update((history,))
        yield pd.DataFrame(out, columns=["topic_partition", "msg_offset", "user_id", "history"])

    return pages.groupBy("user_id").applyInPandasWithState(step, HISTORY_OUTPUT, HISTORY_STATE, "append", GroupStateTimeout.NoTimeout)
