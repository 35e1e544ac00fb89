"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, because late data must never be dropped. Each job can be stopped at any point
and restarted from the same directory without data loss or duplicates.
"""
