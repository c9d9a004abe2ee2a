"""Jobs that turn raw web text into training data for language models.

Each module holds one operator: a function on DataFrames with its own
parameters, and beside it the job ``(spark, folder)`` that applies it to a
whole table of the folder. ``words`` and ``byte_bpe`` are shared helpers that
run inside tasks.
"""
