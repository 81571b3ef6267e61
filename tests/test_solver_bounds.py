"""Test that the solver's data transfer and memory use stay small relative to the plays table."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playweave.functions.memory import release_unused_memory
from tests.support import rows


def make_skewed_plays(spark):
    """Generate plays for 600 users, each with the same 20 artists plus one unique artist."""
    return spark.range(600 * 21).selectExpr(
        "id DIV 21 AS user_id",
        "IF(id % 21 < 20, id % 21, id) AS artist_id",
        "id % 8 AS play_count",
    )


def test_release_unused_memory_preserves_default_allocator():
    original_backend = pa.default_memory_pool().backend_name
    release_unused_memory()
    assert pa.default_memory_pool().backend_name == original_backend
