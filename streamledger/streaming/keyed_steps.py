"""A caller's function along each key's records, exact in whatever order they land.

The function gets one record and the key's state, and returns the new state and at most one row:
``step(record, state) -> (state, row or None)``, all of them dictionaries; a new key's state is None.

After each batch the state of every key that it touched is stored, with the place in the order up to
which it holds.  Records behind that place go on from there.  When a record lands late, the
function is run again from the last stored state before it, over that key's records from there
on; rows already written are replaced.  Other keys are left alone.

One call handles a key's records of one micro-batch, so bound the batches (``maxFilesPerTrigger``)
when a key is hot.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.operators.records import accepted_records, decode_records, dedup_identities
from streamledger.sources.wire import IDENTITY
from streamledger.streaming.tables import batch_path, read_batches, read_if_exists, write_batch

Step = Callable[[dict, dict | None], tuple[dict, dict | None]]

ORDER = ["ts", "part_id", "log_offset", "topic"]
RECORD = [*IDENTITY, "ts", "msg_key", "msg_value"]
RECORD_TYPES = "topic string, part_id int, log_offset bigint, ts timestamp, msg_key int, msg_value int"


class KeyedSteps:
    """``foreachBatch`` handler that runs ``step`` over the accepted records of each non-null key.

    ``state`` and ``row`` name the columns of the function's state and rows with their types.
    ``rows/batch_id=N`` holds every record that batch N handled, with its row if there is one, and
    ``states/batch_id=N`` the states after it.  A replayed batch overwrites what its first attempt left.
    """

    def __init__(self, run_dir: str, step: Step, state: str, row: str) -> None:
        self.rows_dir, self.states_dir, self.seed_dir = (f"{run_dir}/{name}" for name in ("rows", "states", "seed"))
        self.step, self.state, self.row = step, state, row

    def _states(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Stored states that still hold: no later batch brought a record before their place."""
        stored = read_batches(spark, self.states_dir, before=batch_id) if batch_id else None
        seed = read_if_exists(spark, self.seed_dir)
        if seed is not None:
            seed = seed.withColumn("batch_id", F.lit(-1)).withColumn("since", F.lit(None).cast(seed.schema["place"].dataType))
            stored = seed if stored is None else stored.unionByName(seed)
        if stored is None:
            return None
        later = Window.partitionBy("msg_key").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
        return (stored.withColumn("changed", F.min("since").over(later))
                .filter(F.col("changed").isNull() | (F.col("place") < F.col("changed"))))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        place, held = F.struct(*ORDER), f"struct<{self.state}>"
        records = (accepted_records(decode_records(dedup_identities(batch_df))).filter("msg_key is not null")
                   .select(*RECORD).withColumn("place", place))
        states = self._states(spark, batch_id)
        earlier = read_batches(spark, self.rows_dir, before=batch_id) if batch_id else None
        if earlier is not None:
            # Copies share their time, so only that stretch is read back.
            lo, hi = records.agg(F.min("ts"), F.max("ts")).first()
            seen = earlier.filter(F.col("ts").between(F.lit(lo), F.lit(hi))).select(*IDENTITY)
            records = records.join(seen, IDENTITY, "left_anti")
        firsts = records.groupBy("msg_key").agg(F.min("place").alias("since"))
        if states is None:
            begun = firsts.withColumn("state", F.lit(None).cast(held))
        else:
            before = (states.select("msg_key", F.col("place").alias("at"), "state").join(firsts, "msg_key")
                      .filter(F.col("at") < F.col("since"))
                      .groupBy("msg_key").agg(F.max("at").alias("at"), F.max_by("state", "at").alias("state")))
            begun = firsts.join(before, "msg_key", "left")
            if earlier is not None:
                # Records of these keys behind the state they go on from; none where all is in order.
                behind = (earlier.select(*RECORD).distinct().withColumn("place", place).join(begun, "msg_key")
                          .filter(F.col("at").isNull() | (F.col("place") > F.col("at"))).select(*records.columns))
                records = records.unionByName(behind)
        step, names = self.step, [c.split()[0] for c in self.row.split(", ")]

        def along(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(ORDER, ignore_index=True)
            state, out, last = rows["state"].iloc[0], [], len(rows) - 1
            state = None if state is None else dict(state)
            for i, record in enumerate(rows[RECORD].to_dict("records")):
                state, row = step(record, state)
                out.append((row is not None, *[None if row is None else row[n] for n in names],
                            state if i == last else None))
            found = pd.DataFrame(out, columns=["has_row", *names, "state"], dtype=object)
            return pd.concat([rows[RECORD], found], axis=1)

        done = (records.join(begun.select("msg_key", "state"), "msg_key").select(*RECORD, "state")
                .groupBy("msg_key").applyInPandas(
                    along, f"{RECORD_TYPES}, has_row boolean, {self.row}, state {held}"))
        write_batch(done, self.rows_dir, batch_id)
        written = spark.read.schema(done.schema).parquet(batch_path(self.rows_dir, batch_id))
        write_batch(written.groupBy("msg_key").agg(
            F.max(place).alias("place"), F.max_by("state", place).alias("state"), F.min(place).alias("since")),
            self.states_dir, batch_id)

    def output(self, spark: SparkSession) -> DataFrame:
        """The newest row of each record that has one."""
        names = [c.split()[0] for c in self.row.split(", ")]
        rows = read_if_exists(spark, self.rows_dir)
        if rows is None:
            return spark.createDataFrame([], f"{RECORD_TYPES}, {self.row}")
        newest = rows.groupBy(*RECORD).agg(F.max_by(F.struct("has_row", *names), "batch_id").alias("newest"))
        return newest.filter("newest.has_row").select(*RECORD, *[f"newest.{n}" for n in names])


def run_steps(source: DataFrame, steps: KeyedSteps, run_dir: str) -> DataFrame:
    """Drain a stream of wire records through the function; the same ``run_dir`` resumes."""
    (source.writeStream.foreachBatch(steps).option("checkpointLocation", f"{run_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return steps.output(source.sparkSession)


def seed_states(states: DataFrame, run_dir: str) -> None:
    """Let a new run go on from stored states (msg_key, place, state), as another run's ``states`` hold them."""
    newest = states.groupBy("msg_key").agg(F.max_by(F.struct("place", "state"), "batch_id").alias("s"))
    newest.select("msg_key", "s.place", "s.state").write.mode("overwrite").parquet(f"{run_dir}/seed")


def change_since_last(record: dict, state: dict | None) -> tuple[dict, dict | None]:
    """A reading's difference from the reading before it; the first one has none."""
    value = int(record["msg_value"])
    row = None if state is None else {"prev_value": state["value"], "change": value - state["value"]}
    return {"value": value}, row
