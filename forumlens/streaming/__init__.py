"""Structured Streaming versions of the incremental jobs.

Each job takes a streaming DataFrame (a file source in the table-level
wrappers, but any source with the same columns works) and a work folder. The
streaming checkpoint under that folder records the committed source offsets
and Spark's aggregation state, so a restarted job resumes where it stopped.
Results are written from ``foreachBatch`` and keyed by the batch id, so a
micro-batch replayed after a crash finds its output committed and writes
nothing twice. Aggregations in update mode append only the keys they changed
to a change log, read back as each key's latest row. Keyed tables maintained
outside Spark's state store are versioned: version ``batch_id + 1`` derives
from the newest version at or below ``batch_id``.
"""
