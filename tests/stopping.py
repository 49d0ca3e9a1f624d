"""Fault injection that crashes a job after its files are written but before they are committed."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from barmart.sources.files import Folder


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at_commit(*commit_indices: int) -> Iterator[None]:
    """Fail the commit attempts at the given zero-based indices."""
    attempt_counter = itertools.count()
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(attempt_counter) in commit_indices:
            raise Stop(f"stopped before {folder.path(name)}")
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_text_or_fail):
        yield
