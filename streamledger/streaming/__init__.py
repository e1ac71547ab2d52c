"""Micro-batch jobs with checkpointed offsets and state.

Each job runs a Structured Streaming query whose ``foreachBatch`` handler
writes every table it owns as ``{table}/batch_id=N``, overwriting on replay, so
a batch that fails between its writes and its commit is simply written again.
"""
