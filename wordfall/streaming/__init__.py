"""Streaming jobs that incrementally maintain tables in a `TableStore`.

Each job takes a streaming DataFrame and a store and returns the started query. Results are
independent of batch boundaries and arrival order, and input is processed exactly once across
restarts. No job sets a watermark, so late data is never dropped.
"""
