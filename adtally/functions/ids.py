"""Id narrowing.

The exchange's report tables store ids as 32-bit ints, taking the low 32 bits
of each 64-bit id in two's complement, so ids equal in their low half merge.
Reports narrow by default; ``narrow_ids=False`` keeps the full longs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def narrow_id(c) -> Column:
    """Low 32 bits of a long as a signed int: 4294967297 -> 1, 2147483648 -> -2147483648.

    Shifting left then arithmetically right sign-extends bit 31, so the cast
    never overflows (an ANSI-mode ``cast('int')`` of a large long would fail).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.shiftright(F.shiftleft(c.cast(T.LongType()), 32), 32).cast(T.IntegerType())
