"""Batch jobs.

Each job takes ``(spark, data_dir, store_dir=None)`` and returns a DataFrame. It reads tables by name
through ``playshelf.sources.store.Store`` and writes only to ``store_dir``. Jobs that can be expressed in SQL
have a reference query in ``sql/<job>.sql``, and the tests compare the two results.
"""
