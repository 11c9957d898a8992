"""Incremental jobs that keep stored tables up to date as files arrive.

Each job processes the files that have arrived since its last run with the same ``output`` and
returns its table. It can be stopped and restarted at any point without losing or duplicating
rows. The files in ``sql/`` define the final tables in plain SQL as a reference for the tests.
"""
