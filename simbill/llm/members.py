"""A quick test that lets most rows pass by a join that only some of them need."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Exponent of the size of the bit table (2 MB), whatever the number of keys.
BITS = 24


def maybe_among(keys: DataFrame) -> Callable[[Column], Column]:
    """A test of 64-bit hashes that is false only for ones that are not in the only column of ``keys``.

    With many keys more rows pass the test; what is joined afterwards stays right.
    """
    at = keys.select(F.shiftrightunsigned(keys.columns[0], 64 - BITS).cast("int").alias("at")).distinct().toPandas()["at"].to_numpy(np.int64)
    flags = np.zeros(1 << BITS, bool)
    flags[at] = True
    table = keys.sparkSession.sparkContext.broadcast(np.packbits(flags))

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        at = (hashes.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
        return pa.array((table.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    return test
