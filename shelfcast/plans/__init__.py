"""Batch jobs that read inputs from and write outputs to the given paths."""
