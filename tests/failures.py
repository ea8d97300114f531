"""Fault injection that crashes a job between writing its files and committing them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from laurel.sources.tables import Table


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_publishing(table: Table, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, then fail the next once its files are written but not yet committed."""
    original_define_view = Table._define_view
    write_counter = count()

    def define_view_or_fail(self, verb, fields, published):
        is_write = (
            self.name == table.name
            and verb == "ALTER"
            and published != self._published()
        )
        if is_write and next(write_counter) >= after:
            raise Stopped
        original_define_view(self, verb, fields, published)

    with patch.object(Table, "_define_view", define_view_or_fail):
        yield
