"""Structured Streaming jobs that update tables as trip files arrive.

Trips can arrive months late and must still be counted, so no job sets a watermark. Any Spark state
is keyed by location and hour, never by trip. Each job stores its tables and checkpoint in one
folder and resumes from there without losing or duplicating rows.
"""
