"""Batch jobs that take input data and storage locations, write outputs and report run metrics."""
