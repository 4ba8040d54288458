"""Reduce per-task Python worker overhead, which adds up over hundreds of short jobs."""

import gc

# Far more objects than a short task allocates, but far fewer than importing NumPy and Arrow does.
_MAX_UNFROZEN_OBJECTS = 10_000


def freeze_imports() -> None:
    """Exclude a worker's long-lived objects from the full garbage collection after each task.

    Traversing all imported modules can take longer than the task itself.
    """
    if len(gc.get_objects()) > _MAX_UNFROZEN_OBJECTS:
        gc.collect()
        gc.freeze()
