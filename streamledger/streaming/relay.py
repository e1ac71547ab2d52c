"""Handing a running count from one consumer group to the next at agreed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.operators.counting import ARRIVAL_ORDER
from streamledger.operators.ordered import running_total
from streamledger.sources.wire import IDENTITY
from streamledger.streaming.counting import CountingConfig, CountingRun, CountingSink, start_counting_stream
from streamledger.streaming.tables import read_if_exists


def reading_order(handovers: DataFrame) -> list[tuple[str, int | None]]:
    """The groups in their turn, each with the value after which it stops; the last has none.

    Agreed handovers are a handful of rows.
    """
    rows = handovers.orderBy("handover_no").collect()
    return [(r.from_group, r.sentinel) for r in rows] + [(r.to_group, None) for r in rows[-1:]]


class Relay:
    """Groups that read one topic in turn, each going on where the one before it committed.

    They share one checkpoint and one count.  A group's query ends by itself, its last batch committed,
    once its sentinel is written; then the next group's query starts.  A new object on the same
    ``run_dir`` resumes with the group whose turn it is.
    """

    def __init__(self, source: DataFrame, turns: Sequence[tuple[str, int | None]], run_dir: str) -> None:
        self.source, self.turns, self.run_dir = source, list(turns), run_dir
        self.turn = self._turn(source.sparkSession)
        self.sink: CountingSink | None = None
        self.query: StreamingQuery | None = None

    def _turn(self, spark: SparkSession) -> int:
        """Whose turn it is by what the groups have committed and written so far."""
        commits = read_if_exists(spark, f"{self.run_dir}/progress")
        newest = None if commits is None else commits.orderBy(F.desc("batch_id")).select("group_id", "batch_id").first()
        if newest is None:
            return 0
        turn = [group for group, _ in self.turns].index(newest.group_id)
        last = CountingRun(self.run_dir).output(spark).filter(
            (F.col("batch_id") == newest.batch_id) & (F.col("msg_value") == F.lit(self.turns[turn][1])))
        return turn + 1 if last.limit(1).count() else turn

    def catch_up(self) -> None:
        """Read all that has arrived, changing groups where that is due."""
        while True:
            group, sentinel = self.turns[self.turn]
            if self.query is None:
                self.sink = CountingSink(self.run_dir, CountingConfig(
                    poison_mode="ordinary", group_id=group, sentinel=sentinel))
                self.query = start_counting_stream(self.source, self.sink, "100 milliseconds")
            self.query.processAllAvailable()
            if not self.sink.stop.wanted:
                return
            self.query.awaitTermination()
            self.query, self.turn = None, self.turn + 1

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
            self.query = None

    def counted(self, spark: SparkSession) -> DataFrame:
        """All accepted records with the group that read them and the count in order of arrival.

        Arrival goes by batch first, then by time, so late records count where they landed.
        """
        readers = spark.read.parquet(f"{self.run_dir}/progress").select("batch_id", "group_id").distinct()
        rows = CountingRun(self.run_dir).output(spark).drop("running_count")
        # One number that grows along both: no moment has as many as ten thousand million seconds.
        basis = F.col("batch_id") * 10_000_000_000 + F.unix_seconds("ts")
        return running_total(rows, [], ["batch_id", *ARRIVAL_ORDER], "running_count", basis=basis).join(
            readers, "batch_id").select(*IDENTITY, "group_id", "batch_id", "msg_key", "msg_value", "running_count")
