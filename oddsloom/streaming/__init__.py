"""Structured Streaming jobs that incrementally update stored tables.

Each job accepts any streaming DataFrame and returns writers; the caller sets the trigger and checkpoint location.
No job uses a watermark, because corrections must be applied however late they arrive. Every write replaces all rows
for its keys, so replaying a micro-batch after a restart is idempotent.
"""
