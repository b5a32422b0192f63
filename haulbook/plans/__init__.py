"""Job and report entry points: ``plan(spark, folder)`` reads a folder of input tables and returns a DataFrame.

Additional arguments take their defaults from `haulbook.plans.defaults`. Plans that write data accept an ``output``
folder, falling back to a scratch folder that is removed when the application ends. Inputs are never modified.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries, and the tests compare their results.
"""
