"""Spark pipelines for game libraries, a store catalog and game recommendations across all users.

``plans`` and ``streaming`` define the jobs. They read and write tables through ``sources`` and apply
the DataFrame transformations in ``operators`` and ``learning``.
"""

__version__ = "0.1.0"
