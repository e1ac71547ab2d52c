"""A general per-key state function on a stream, with state in the checkpoint.

``map_with_state`` applies a caller's function to each key's new records, in
order, together with that key's state, and emits zero or more rows per record.
State lives in Spark's state store inside the query checkpoint, so it survives
restarts.  Records of one key in one micro-batch are handled by one Python call,
so bound batch size (``maxFilesPerTrigger`` / ``maxBytesPerTrigger``) when some
key is hot; for sums and counts the bucketed prefix sum of the counting sink
scales better.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# step(key, records sorted in order, state tuple or None) -> (output rows, new state tuple)
StepFunction = Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]


def map_with_state(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                   step: StepFunction, output_schema: StructType | str,
                   state_schema: StructType | str) -> DataFrame:
    """Apply ``step`` per key to each micro-batch's records, carrying per-key state."""
    order = list(order)
    schema = (output_schema if isinstance(output_schema, StructType)
              else stream.sparkSession.createDataFrame([], output_schema).schema)
    names = [f.name for f in schema.fields]

    def apply(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState):
        batch = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        previous = state.get if state.exists else None
        out, new_state = step(key, batch, previous)
        state.update(new_state)
        yield out[names]

    return stream.groupBy(*keys).applyInPandasWithState(
        apply, schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_sum_step(value: str, out: str) -> StepFunction:
    """A step that adds ``value`` to a per-key 64-bit sum and reports it per record."""

    def step(key: tuple, batch: pd.DataFrame, state: tuple | None):
        start = 0 if state is None else int(state[0])
        sums = batch[value].astype("int64").cumsum() + start
        result = batch.assign(**{out: sums})
        return result, (int(sums.iloc[-1]) if len(sums) else start,)

    return step
