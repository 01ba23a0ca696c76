"""Stable 64-bit vertex ids for the developer-repository graph.

The id is the upper half of a name-based (version 3) UUID built from a
digest of the name, so the same name always maps to the same vertex across
runs and engines:

1. ``hex1`` = lower-case hex MD5 of the name's UTF-8 bytes, leading zeros
   removed;
2. ``h`` = MD5 of ``hex1``;
3. the first 8 bytes of ``h`` with the high nibble of the 7th byte set to
   ``0011``, read as a big-endian signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vertex_id(name: Column) -> Column:
    inner = F.regexp_replace(F.md5(name), "^0+", "")
    digest = F.md5(inner)
    first_eight_bytes = F.concat(F.substring(digest, 1, 12), F.lit("3"), F.substring(digest, 14, 3))
    # A negative target base makes conv read the 64 bits as a signed number.
    return F.conv(first_eight_bytes, 16, -10).cast("bigint")
