"""Structured Streaming jobs that read from the bronze folders.

Each job takes a warehouse and returns a `DataStreamWriter`; the caller sets the trigger and starts it.
No job uses a watermark, because late-arriving lines must be counted no matter how late they are.
"""
