"""Structured Streaming jobs that update tables incrementally.

Quotes can arrive months late and must still be counted, so no job uses a watermark. Every job can
be stopped at any point and restarted on the same folder without losing or duplicating input.
"""
