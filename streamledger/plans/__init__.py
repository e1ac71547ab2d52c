"""End-to-end jobs over a folder of tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``{data_dir}/{table}.parquet`` and returns its result as a DataFrame.  Jobs that
write (publishing, retention, ingest, streams) put their output in a fresh
folder under the session's checkpoint root.  Where a result can be stated in
SQL, the job's module holds that statement as a constant beside the job.
"""
