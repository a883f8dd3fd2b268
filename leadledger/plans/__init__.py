"""Batch jobs that compute a table, audit it and publish it."""
