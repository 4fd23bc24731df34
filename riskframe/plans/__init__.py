"""Jobs: each reads the stored tables of a data folder and runs one pipeline step.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame, so a
caller (or a scheduler) decides when to run and where to write it.
"""
