"""Memory management for Python workers, which Spark reuses across tasks."""

import pyarrow as pa


def release_unused_memory() -> None:
    """Release freed array memory back to the operating system.

    Arrow and NumPy use separate allocators, and neither can reuse memory the other has freed.
    Without this, a worker's footprint grows to the sum of both peaks and never shrinks.
    """
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        # Arrow only releases the active pool. The last iteration restores the default pool.
        pa.set_memory_pool(pool)
        pool.release_unused()
