"""Batch jobs that apply operators to a set of run dates and write the results."""
