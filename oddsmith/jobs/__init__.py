"""Batch jobs that read from input paths, perform a single task and write the result."""
