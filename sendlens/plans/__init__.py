"""Jobs: each reads the landed tables under a folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
landed ``<name>.parquet`` tables; report ranges and other parameters are
keyword arguments.
"""
