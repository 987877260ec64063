"""Structured Streaming forms of the jobs.

Sources are topic folders read in arrival order; sinks are exactly-once file
sinks (append) or change logs merged idempotently per micro-batch (upserts).
Per-key state that Spark has no built-in operator for (flag repair, daily
firsts, returning users, amount deltas) is kept by ``applyInPandasWithState``
in the checkpoint; event-time windows use watermarks and append mode.
"""
