"""Batch jobs.

Each module contains DataFrame transformations and *jobs* that connect them to storage. A job takes
``(spark, data_dir)`` and returns its result as a DataFrame. ``out_dir`` is where it writes its tables, and where it
loads the readings and models written by earlier jobs.
"""
