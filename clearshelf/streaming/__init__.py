"""Streaming jobs that incrementally update a table as files and records arrive.

No job uses a watermark, so late data is never dropped. The final table is the same regardless of
batch boundaries, arrival order and restarts.
"""
