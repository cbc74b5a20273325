"""Structured Streaming jobs that keep stored tables up to date.

These tables accept arbitrarily late data, so watermarks cannot bound their state. Spark's state
store is used only where the key space is bounded, such as one row per station. Elsewhere the target
table holds the state: each micro-batch is reduced independently and merged into the affected
partitions. The batch id is committed with the rows, so replays after a restart are idempotent.

Each job processes all available files and returns its table. When rerun with the same ``out_dir``,
it resumes from the checkpoint there. If ``every`` is set to a trigger interval, such as
``"1 minute"``, it keeps polling for new files until its query is stopped.
"""
