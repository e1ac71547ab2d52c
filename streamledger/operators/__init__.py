"""DataFrame -> DataFrame transformations over log, consumer and sink tables.

Each operator is a plain function of DataFrames, shared by batch jobs and by the
micro-batch handlers of streaming jobs.
"""
