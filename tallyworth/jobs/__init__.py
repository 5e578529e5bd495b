"""Batch jobs that write reports and tables.

Each job writes only to its own paths in the output directory and returns its main result. Jobs are
idempotent: rerunning after a successful or interrupted run leaves the same output rows.
"""
