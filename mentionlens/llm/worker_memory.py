"""What a Python worker keeps from task to task: the working memory of one stage.

Workers outlive stages.  A stage that looks words up keeps those that it has
seen; the next one frees that memory before it fills its own.  Freed memory
stays with the process until it is returned to the system, where the executor
can use it.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """The object that an earlier task of this stage made, or a new one in the place of any other stage's."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Free what earlier stages have kept, and return all unused memory to the system."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # what Python and NumPy have freed
