"""Cache objects in a Python worker for reuse across tasks."""

import sys
import uuid
from collections.abc import Callable
from types import ModuleType

_WORKER_CACHE_NAME = "postloom_worker_store"


def once_per_worker[Loaded](
    cache_key: str, load: Callable[[], Loaded]
) -> Callable[[], Loaded]:
    """Wrap ``load`` so that each worker calls it once, regardless of how many tasks it runs.

    A worker caches one object per ``cache_key``; the next job to use that key replaces it. This package is
    serialized with every task and its globals do not outlive the task, so the cache lives in a separate module.
    """
    version = uuid.uuid4()

    def get_or_load() -> Loaded:
        cache = vars(
            sys.modules.setdefault(_WORKER_CACHE_NAME, ModuleType(_WORKER_CACHE_NAME))
        )
        if cache_key not in cache or cache[cache_key][0] != version:
            cache.pop(cache_key, None)
            cache[cache_key] = (version, load())
        return cache[cache_key][1]

    return get_or_load
