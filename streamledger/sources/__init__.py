"""Readers for log tables and their catalogues, batch and streaming."""

from streamledger.sources.tables import read_table
from streamledger.sources.wire import (
    IDENTITY,
    WIRE_SCHEMA,
    from_offsets,
    kafka_to_wire,
    kafka_wire_stream,
    read_wire_log,
    wire_stream,
)

__all__ = ["IDENTITY", "WIRE_SCHEMA", "from_offsets", "kafka_to_wire", "kafka_wire_stream",
           "read_table", "read_wire_log", "wire_stream"]
