"""Graph operators that take and return DataFrames.

Pages are identified by a ``page_id`` column and links by ``src`` and ``dst``, all BIGINT and
never null.
"""
