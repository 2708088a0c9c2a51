"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory, which also holds the
checkpoint. ``every`` sets the trigger interval, such as ``"1 minute"``; without it, the query processes
all available data and stops. Restarting on the same directory resumes without losing or duplicating rows.

Updates can arrive arbitrarily late, so no job sets a watermark: any threshold would drop updates.
"""
