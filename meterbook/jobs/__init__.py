"""Batch jobs that maintain stored tables. Each is safe to interrupt at any point and rerun.

Each job has two forms: steps that take DataFrames and tables, for a scheduler to call, and a
wrapper that takes a session and a source, runs those steps and returns the result. The wrapper
writes under `target`, or to scratch space as a dry run if no target is given.
"""
