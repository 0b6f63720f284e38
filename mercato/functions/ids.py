"""Text ids in half the bytes, for steps that shuffle rows by them.

Marketplace ids are mostly 32 hexadecimal digits, random text that no fast
codec shrinks. As 16 bytes they are as good for joining, grouping and counting.
The short form is exact for every text, but sorts like the text only among
hexadecimal ids, so order rows by the full id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import col_

# Follows the bytes of any other text, which makes it longer than 16 bytes.
_OTHER = bytes(17)


def _once(c, change) -> Column:
    """``change`` of ``c``, which the plan then holds once. Ids are shortened
    again in step after step, so repeats would multiply."""
    return F.transform(F.array(col_(c)), change)[0]


def short_id(c) -> Column:
    """The id as bytes; two are equal exactly where their texts are."""
    return _once(c, lambda text: F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(
        F.concat(text.cast("binary"), F.lit(_OTHER))
    ))


def full_id(c) -> Column:
    """The text that :func:`short_id` was given."""
    return _once(c, lambda short: F.when(F.length(short) == 16, F.lower(F.hex(short))).otherwise(
        F.substr(short, F.lit(1), F.length(short) - len(_OTHER)).cast("string")
    ))


def with_short_ids(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the text columns among ``columns`` as short ids."""
    types = dict(df.dtypes)
    return df.withColumns({c: short_id(c) for c in columns if types[c] == "string"})


def with_full_ids(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the short ids among ``columns`` as text again."""
    types = dict(df.dtypes)
    return df.withColumns({c: full_id(c) for c in columns if types[c] == "binary"})
