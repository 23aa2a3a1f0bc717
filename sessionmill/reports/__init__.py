"""Audits and usage reports, implemented as DataFrame transformations.

Like the stored tables, a ``silver`` argument may contain duplicate and incomplete rows; each
distinct, complete event key counts as one action. Gold rows are also valid input. A
``deliveries`` argument contains landing rows with their ``batch_date``.
"""
