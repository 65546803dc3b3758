"""Structured Streaming jobs.

Rows can arrive days late and must not be dropped, so no job uses a watermark. Aggregates are kept in Spark's state
store. Order-dependent jobs persist rows in tables instead, because keyed state would put the entire history of a
high-volume station into a single task.

Each ``start_*`` function takes a streaming DataFrame from any source and returns the running query. Each
``stream_*`` job consumes an input table: it stops after processing the available data, or runs continuously if
``every`` is a trigger interval such as ``"2 minutes"``. Rerunning with the same ``out_dir`` resumes from the last
checkpoint.
"""
