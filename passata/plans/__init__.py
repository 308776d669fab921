"""Batch jobs. Each takes ``(spark, input_dir, output_dir=None)`` and returns its result."""
