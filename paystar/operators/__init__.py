"""DataFrame -> DataFrame operators of the payment pipeline.

Each operator takes its columns, keys and lists as arguments, neither writes nor
collects, and can be chained with ``DataFrame.transform``.
"""
