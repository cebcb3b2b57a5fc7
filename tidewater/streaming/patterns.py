"""Event-sequence patterns on streams, in event-time order.

Rows of a key reach the stateful function in arrival order and in several
batches.  Each key's state holds the rows not yet final (newer than the
watermark) and the last ``n - 1`` final rows.  A row becomes final once the
watermark passes it (no earlier row can still arrive); final rows are taken
in event-time order and each, with the rows before it, is tested as the last
row of a match.  The state of a quiet key is dropped once no match can
start from it.
"""

from __future__ import annotations

import json
import math
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = "pending STRING, tail STRING"


def _plain(values) -> list:
    """Python values from a pandas row: nulls (None, NA, NaN) as None, numpy scalars unwrapped."""
    out = []
    for v in values:
        if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
        else:
            out.append(v.item() if hasattr(v, "item") else v)
    return out


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _integral_columns(df: DataFrame, cols: list[str]) -> dict[str, str]:
    """Nullable-integer dtypes for the integral columns, so nulls do not turn them into floats."""
    return {c: "Int64" for c in cols if isinstance(df.schema[c].dataType, _INTEGRAL)}


def sequence_matches(events: DataFrame, key: str, time_col: str, tiebreak: str, cols: list[str],
                     n: int, match: Callable[[list[list]], tuple | None], out_schema: str,
                     time_ms: int, within_ms: int, late: str | None) -> DataFrame:
    """Matches of ``n`` successive rows per key, found as the watermark advances.

    ``match`` gets the ``n`` rows ``[time, tiebreak, *cols]`` in order and
    returns the output fields after the key, or ``None``.  ``time_ms`` is the
    number of milliseconds per unit of ``time_col``.  With ``late`` a
    watermark of that delay is declared on ``time_col``; with ``None`` the
    stream must already carry one (a query may declare only one).
    """
    fields = [time_col, tiebreak, *cols]
    stamped = events
    if late is not None:
        stamped = (events.withColumn("_event_time", F.timestamp_millis(F.col(time_col) * time_ms))
                   .withWatermark("_event_time", late))
    names = [f.split()[0] for f in out_schema.split(",")]

    def step(key_value, batches, state):
        if state.hasTimedOut and not state.exists:
            return
        pending, tail = ([], [])
        if state.exists:
            pending_json, tail_json = state.get
            pending, tail = json.loads(pending_json), json.loads(tail_json)
        for pdf in batches:
            pending.extend(_plain(row) for row in pdf[fields].itertuples(index=False, name=None))
        pending.sort(key=lambda r: (r[0], r[1]))
        mark = state.getCurrentWatermarkMs()
        ready = [r for r in pending if r[0] * time_ms <= mark]
        pending = [r for r in pending if r[0] * time_ms > mark]
        found = []
        for row in ready:
            tail.append(row)
            if len(tail) >= n:
                hit = match(tail[-n:])
                if hit is not None:
                    found.append((key_value[0], *hit))
            tail = tail[-(n - 1):]
        if pending:
            state.update((json.dumps(pending), json.dumps(tail)))
            state.setTimeoutTimestamp(max(pending[-1][0] * time_ms, mark) + 1)
        elif tail and tail[-1][0] * time_ms + within_ms > mark:
            state.update(("[]", json.dumps(tail)))
            state.setTimeoutTimestamp(tail[-1][0] * time_ms + within_ms + 1)
        else:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=names)

    return (stamped.groupBy(key)
            .applyInPandasWithState(step, out_schema, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


TIMER_STATE_SCHEMA = "pending STRING, first BIGINT, last BIGINT, fails INT"


def timer_alerts_stream(events: DataFrame, key: str, time_col: str, tiebreak: str,
                        fail_col: str, wait: int, n: int, out_schema: str, time_ms: int,
                        late: str) -> DataFrame:
    """Failure-timer alerts on a stream, with event-time timers.

    Rows become final as the watermark passes them and run the timer in
    event-time order (``fail_col`` true for a failure, false for a success;
    other rows must be filtered out before).  A list whose deadline the
    watermark has passed can no longer grow, so it is flushed from the
    timeout; the key's state is removed when nothing is pending.
    """
    stamped = (events.withColumn("_event_time", F.timestamp_millis(F.col(time_col) * time_ms))
               .withWatermark("_event_time", late))
    names = [f.split()[0] for f in out_schema.split(",")]

    def step(key_value, batches, state):
        pending, first, last, fails = [], None, None, 0
        if state.exists:
            pending_json, first, last, fails = state.get
            pending, fails = json.loads(pending_json), fails or 0
        for pdf in batches:
            pending.extend(_plain(row) for row in
                           pdf[[time_col, tiebreak, fail_col]].itertuples(index=False, name=None))
        pending.sort(key=lambda r: (r[0], r[1]))
        mark = state.getCurrentWatermarkMs()
        ready = [r for r in pending if r[0] * time_ms <= mark]
        pending = [r for r in pending if r[0] * time_ms > mark]
        found = []
        for t, _, is_fail in ready:
            if fails and t > first + wait:
                if fails >= n:
                    found.append((key_value[0], first, last, fails))
                fails = 0
            if is_fail:
                if fails == 0:
                    first = t
                last, fails = t, fails + 1
            else:
                fails = 0
        if fails and (first + wait) * time_ms < mark:
            if fails >= n:
                found.append((key_value[0], first, last, fails))
            fails = 0
        if pending or fails:
            wake = [(first + wait) * time_ms + 1] if fails else []
            wake += [pending[0][0] * time_ms] if pending else []
            state.update((json.dumps(pending), first, last, fails))
            state.setTimeoutTimestamp(max(min(wake), mark + 1))
        else:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=names)

    return (stamped.groupBy(key)
            .applyInPandasWithState(step, out_schema, TIMER_STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


RUNNING_STATE_SCHEMA = "acc STRING"

_FOLD = {
    "sum": lambda acc, v: acc if v is None else (v if acc is None else acc + v),
    "count": lambda acc, v: (acc or 0) + (0 if v is None else 1),
    "max": lambda acc, v: acc if v is None else (v if acc is None else max(acc, v)),
    "min": lambda acc, v: acc if v is None else (v if acc is None else min(acc, v)),
}


def running_stream(events: DataFrame, key: str, order: str, specs: list[tuple[str, str, str]],
                   carry: list[str], out_schema: str) -> DataFrame:
    """Running aggregates per key on a stream, one output row per input row.

    ``specs`` are ``(output, kind, column)`` with kind sum, count (non-null
    values), max or min.  A key's accumulators live in its state; each
    micro-batch's rows are folded in ``order`` (arrival order, e.g. a
    sequence number), and ``carry`` columns are copied to the output.
    """
    names = [f.split()[0] for f in out_schema.split(",")]
    cols = [order, *carry, *[c for _, _, c in specs]]
    dtypes = _integral_columns(events, cols)

    def step(key_value, batches, state):
        acc = json.loads(state.get[0]) if state.exists else [None] * len(specs)
        rows = [_plain(r) for pdf in batches
                for r in pdf[cols].astype(dtypes).itertuples(index=False, name=None)]
        rows.sort(key=lambda r: r[0])
        out = []
        for row in rows:
            values = row[1 + len(carry):]
            acc = [_FOLD[kind](a, v) for a, (_, kind, _), v in zip(acc, specs, values)]
            out.append((key_value[0], *row[:1 + len(carry)], *acc))
        state.update((json.dumps(acc),))
        if out:
            yield pd.DataFrame(out, columns=names)

    return events.groupBy(key).applyInPandasWithState(
        step, out_schema, RUNNING_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
