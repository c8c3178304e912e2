"""Structured Streaming jobs.

Every ``start_*`` function takes a streaming DataFrame and a warehouse and returns the running query.
Without an ``interval`` it processes all available data and stops. When restarted on the same warehouse, it
resumes from its checkpoint without losing or duplicating rows.

Tracker readings can arrive days late and must still be processed. A watermark would drop them and a state
store without one would grow without bound, so most jobs keep their state in tables sorted by time
slot or by id, and read only the ranges relevant to each batch.
"""
