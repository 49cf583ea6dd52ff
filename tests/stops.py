"""Fault injection helpers that crash a job just before or just after it commits."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from unittest.mock import patch

from tallyhouse.sources.folder import Folder


class Stop(Exception):
    """Raised to simulate a killed job."""


def crash_before_commit(
    predicate: Callable[[str], bool] = bool,
) -> AbstractContextManager:
    """Crash after all data is written, before the first commit whose text matches ``predicate``."""
    return _inject_crash(predicate, publish_first=False)


def crash_after_commit(
    predicate: Callable[[str], bool] = bool,
) -> AbstractContextManager:
    return _inject_crash(predicate, publish_first=True)


def _inject_crash(
    predicate: Callable[[str], bool], publish_first: bool
) -> AbstractContextManager:
    original_publish = Folder.publish_text

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if publish_first or not predicate(text):
            original_publish(folder, name, text)
        if predicate(text):
            raise Stop

    return patch.object(Folder, "publish_text", publish_or_crash)
