"""ZIP-code text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_zip(raw: Column | str) -> Column:
    """First five characters when all are digits 0-9, else null.

    '11201-1234' gives '11201', '00083' stays, and '83', ' 11201', 'N/A',
    empty and null give null.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    head = F.substring(raw, 1, 5)
    return F.when(head.rlike("^[0-9]{5}$"), head)


def zip_label(raw: Column | str) -> Column:
    """Render a ZIP stored as a number ('10001.0', '83') as five digits.

    Text that reads as a decimal number equal to a whole number from 0 to
    99999 becomes that number zero-padded to five digits; anything else is
    null. Surrounding white space is ignored.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    number = F.when(
        text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
        text.try_cast("double"),
    )
    whole = (number == F.floor(number)) & number.between(0, 99999)
    return F.when(whole, F.lpad(number.cast("bigint").cast("string"), 5, "0"))
