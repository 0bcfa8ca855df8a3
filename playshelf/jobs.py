"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playshelf.plans import (
    catalog,
    community,
    housekeeping,
    ingest,
    libraries,
    models,
    recommendations,
    reports,
    tastes,
    texts,
)
from playshelf.streaming import catalog as catalog_streams
from playshelf.streaming import libraries as library_streams
from playshelf.streaming import monitoring

MODULES = (
    ingest,
    libraries,
    catalog,
    recommendations,
    tastes,
    texts,
    reports,
    community,
    models,
    library_streams,
    catalog_streams,
    monitoring,
    housekeeping,
)

# A job is any function in these modules whose signature starts with (spark, data_dir, store_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:3]
    == ["spark", "data_dir", "store_dir"]
}
