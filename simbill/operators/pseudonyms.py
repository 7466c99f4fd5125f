"""Pseudonyms for ids, which only the holder of a secret key can make."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(ids: Column, kind: str, key: bytes) -> Column:
    """A keyed hash of each id text, different for each ``kind`` of id; NULL stays NULL.

    Equal texts get equal pseudonyms with the same key. Trying all possible ids doesn't
    help without it. The key travels inside the function, so it shows neither in plans
    nor in Spark's logs, as a literal would.
    """

    @F.arrow_udf("string")
    def hashed(column: pa.Array) -> pa.Array:
        held = column.dictionary_encode()  # each id once
        names = [None if x is None else hmac.digest(key, f"{kind}:{x}".encode(), "sha256").hex()[:32] for x in held.dictionary.to_pylist()]
        return pa.array(names, pa.string()).take(held.indices)

    return hashed(ids)
