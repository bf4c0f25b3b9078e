"""Structured Streaming variants of the log and firewall jobs.

Every stream is checkpointed under a run folder (in the shared ``spark.checkpoint.dir`` by
default) and writes through an exactly-once file sink, so a restart neither loses nor repeats
output. Windowed aggregations run in append mode with a one-hour event-time watermark: a window
is emitted once, when it can no longer change. When a bounded input is known to be complete,
:func:`close_input` drops an end-of-input marker (an event far past every window) into the
stream so the last windows close; the marker's own window never closes and is never emitted.
"""
