"""Reproducible pseudo-random numbers from row ids.

``rand()`` and ``randomSplit`` depend on how rows are partitioned, so a rerun on a
different cluster gives a different split. A hash of the id does not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def unit_hash(id_col: Column | str, seed: int | str = 0) -> Column:
    """u(x) in [0, 1): the first 8 hex digits of md5('<seed>:<x>') read as an integer, over 2^32."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)


def hash_on(seed: np.ndarray, value: np.ndarray) -> np.ndarray:
    """``F.xxhash64`` with one more column: its value for the columns before is ``seed``, ``value`` holds 32- or 64-bit integers."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turned = lambda h, bits: (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))
    h = seed.astype(np.int64).view(np.uint64) + p5 + np.uint64(value.dtype.itemsize)
    if value.dtype.itemsize == 4:
        h = turned(h ^ (value.view(np.uint32).astype(np.uint64) * p1), 23) * p2 + p3
    else:
        h = turned(h ^ (turned(value.view(np.uint64) * p2, 31) * p1), 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return (h ^ (h >> np.uint64(32))).view(np.int64)
