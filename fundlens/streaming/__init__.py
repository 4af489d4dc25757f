"""Structured Streaming jobs over the transaction and NAV payload feeds.

Every job reads its feed as a file stream with a declared schema, keeps its
state in the checkpoint, and writes each micro-batch to a sink folder keyed
by batch id.  A batch replayed after a restart overwrites its own output,
so the sinks are exactly-once.  Aggregating sinks are change logs: a key's
current value is its row from the latest batch that emitted it
(:func:`fundlens.streaming.sinks.read_latest`).
"""
