"""Structured Streaming jobs that incrementally update tables as files arrive.

Data loggers resend and correct readings days later, so late data is always accepted and no
watermarks are used. Without watermarks Spark's state store would grow without bound, so state is
persisted in tables instead. Each micro-batch appends its own reduced rows, plus updated totals for
only the affected keys. Appended rows are merged on read, and day partitions are compacted
periodically.
"""
