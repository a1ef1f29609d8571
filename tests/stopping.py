"""Helpers for simulating a crash while a job is writing its output."""

from contextlib import contextmanager
from itertools import count

import pytest

from skytally.sources.filesystem import HadoopDirectory


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at_rename(number):
    """Raise ``SimulatedCrash`` on the given rename (1-based) within the context."""
    original_move = HadoopDirectory.move
    call_counter = count(1)

    def move_or_crash(self, name, new_name):
        if next(call_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        original_move(self, name, new_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopDirectory, "move", move_or_crash)
        yield
