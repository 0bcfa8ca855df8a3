"""Atomic commits: numbered output directories that become visible only once fully written."""

import logging
import re
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from playshelf.sources import files

_log = logging.getLogger(__name__)


class Commit(NamedTuple):
    number: int
    kind: str
    path: str


def list_completed_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List the commits in ``folder``, oldest first, excluding incomplete writes."""
    markers = files.glob(spark, f"{folder}/commit=*/_DONE.*")
    matches = (
        re.fullmatch(r"(.*/commit=(\d+))/_DONE\.(\w+)", marker) for marker in markers
    )
    return sorted(Commit(int(match[2]), match[3], match[1]) for match in matches)


def write_commit(
    spark: SparkSession, folder: str, kind: str, write_fn: Callable[[Commit], None]
) -> Commit:
    """Reserve the next commit directory, populate it with ``write_fn``, then mark it as complete."""
    existing = [
        int(path.rpartition("=")[2]) for path in files.glob(spark, f"{folder}/commit=*")
    ]
    # Reserve the number first: even jobs that only read a table may refresh the same derived table concurrently.
    number = next(
        n
        for n in count(max(existing, default=0) + 1)
        if files.create_if_absent(spark, f"{folder}/claims/{n}")
    )
    commit = Commit(number, kind, f"{folder}/commit={number}")
    write_fn(commit)
    files.touch(spark, f"{commit.path}/_DONE.{kind}")
    _log.info("Wrote %s %s", kind, commit.path)
    return commit
