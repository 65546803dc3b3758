"""Column expressions that use only built-in Spark functions and run inside the JVM.

Long formulas take column names and are written as SQL. Building them with Column operators would cost thousands of
round trips to the JVM, which a streaming query would repeat for every micro-batch.
"""
