"""Structured Streaming jobs: continuous event summaries, counter rates,
replication backlog and event ingestion.

Each job reads a table as a stream, keeps its state in a checkpoint under a
store folder, and appends finalised results exactly once, so a stop and a
restart neither lose nor repeat output.  ``run_*`` functions drive a stream
to the end of the available input (``availableNow``) and return the stored
result.
"""
