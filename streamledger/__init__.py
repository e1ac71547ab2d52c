"""Restartable, stateful analytics over keyed message logs, built on Spark.

The package reads message logs (a Parquet log table or a Kafka topic), decodes
their records, numbers and counts them exactly once across restarts, writes
output idempotently, applies retention and audits what consumers delivered.

Layout:

* ``functions``  column expressions (decoding, encoding, time, text rendering)
* ``sources``    table readers, the wire schema, streaming sources, landing ingest
* ``operators``  DataFrame -> DataFrame transformations
* ``streaming``  micro-batch jobs with checkpointed offsets and state
* ``plans``      end-to-end jobs over a folder of tables, one per report or job
"""

from streamledger.workspace import new_run_dir, work_root

__all__ = ["new_run_dir", "work_root"]
