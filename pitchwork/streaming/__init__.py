"""Structured Streaming jobs.

Each job takes a session, the raw tables folder and an `out_dir`, processes the files that have
landed since its last run on that `out_dir`, and returns the table that it maintains. Data can
arrive years late, so no job uses a watermark to drop rows.
"""
