"""Structured Streaming forms of the batch jobs.

Each job consumes an input table as a stream (any number of micro-batches,
in any arrival order the job promises to tolerate).  Totals that only grow
live in Spark's state store.  Jobs whose rows may be replaced later store each
arrival once, already counted, and settle which arrivals count when the
result is read.  Results are change logs under ``spark.checkpoint.dir``.  A job
can be stopped and restarted from its checkpoint without losing or double
counting rows.
"""
