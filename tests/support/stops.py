"""Fault injection helpers that fail jobs at commit boundaries."""

import contextlib
import itertools
from collections.abc import Callable, Iterator
from unittest import mock

from pyspark.errors import StreamingQueryException

from linebook.sources.versions import VersionedFolder


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextlib.contextmanager
def stopping(moments: Iterator[bool]) -> Iterator[None]:
    """Read a flag from `moments` before and after every table commit, raising `Stopped` if it is true."""
    original_commit = VersionedFolder.commit

    def commit_with_failures(*args, **kwargs):
        if next(moments):
            raise Stopped
        version = original_commit(*args, **kwargs)
        if next(moments):
            raise Stopped
        return version

    with mock.patch.object(VersionedFolder, "commit", commit_with_failures):
        yield


def run_with_injected_failures(
    job: Callable[[], object], after_stop: Callable[[], object] = lambda: None
) -> int:
    """Retry a job until it succeeds, failing each attempt one commit boundary later. Return the failure count."""
    for failure_count in itertools.count():
        try:
            with stopping(boundary == failure_count for boundary in itertools.count()):
                job()
            return failure_count
        except Stopped:
            after_stop()


def run_stream_with_injected_failures(start: Callable) -> int:
    """Restart a stream until it catches up, failing it right after each commit. Return the failure count."""
    for failure_count in itertools.count():
        try:
            with stopping(itertools.cycle([False, True])):
                start().awaitTermination()
            return failure_count
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
