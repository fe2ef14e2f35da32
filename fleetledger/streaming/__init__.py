"""Structured Streaming jobs that process uploads as they arrive in an input folder.

A rental may be uploaded months after it ended and must still be counted, so state cannot be
expired with a watermark. State that grows with the rentals is therefore stored in time-partitioned
tables: a batch reads only the affected periods and shuffles and writes only its own keys, and a
restart has no state to reload.
"""
