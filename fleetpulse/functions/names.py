"""Instance and machine names are typed by hand: case and trailing blanks vary.

Every join, group and window on a server name uses the folded form, which is also
what reports print, so that ``hubsql00\\central `` and ``HUBSQL00\\CENTRAL`` are one server.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(col: Column | str) -> Column:
    """Upper-cased name with surrounding blanks removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def machine_of(instance: Column | str) -> Column:
    """Host part of ``HOST\\SERVICE`` (or the whole name for a default instance), folded."""
    c = F.col(instance) if isinstance(instance, str) else instance
    return fold_name(F.substring_index(c, "\\", 1))
