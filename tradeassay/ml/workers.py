"""Memory tuning for Python workers that run hundreds of short tasks over cached blocks."""

import gc
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GC_OBJECT_THRESHOLD = 20_000
_REUSED_BYTES = 30 * 2**20


def tune_worker_memory() -> None:
    """Reduce recurring GC and allocation overhead in this worker. Call before reading any data.

    After every task, the garbage collector scans all objects of the imported libraries unless they
    are frozen. They are frozen only once, so garbage from later tasks is still collected.
    After every block, the allocator releases temporary arrays to the OS unless a larger allocation
    has already been freed, so a large buffer is allocated and freed up front.
    """
    # Counting frozen objects also traverses them, so check the unfrozen count first.
    if len(gc.get_objects()) > _GC_OBJECT_THRESHOLD and not gc.get_freeze_count():
        gc.collect()
        gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)
