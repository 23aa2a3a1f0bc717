"""Structured Streaming versions of the jobs.

Each function starts a query and returns it. A query restarted with the same ``checkpoint`` folder
resumes where it stopped. State that grows with event volume is kept in date-partitioned tables
rather than in the state store, where a shared account would be a hot key in a single task. All
writes are idempotent, so replaying a micro-batch neither loses nor duplicates rows.
"""
