"""Structured Streaming: ingest daily message files as they arrive and keep running totals.

Sources are file streams over a landing folder; progress lives in a
checkpoint folder, so a stopped job restarts where it left off, reading each
file exactly once.  Jobs run with ``trigger(availableNow=True)`` to process
everything that has arrived and stop, or with a processing-time trigger to
run continuously.
"""
