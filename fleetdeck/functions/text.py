"""Text normalisation for device-sent labels such as ``'Front '`` or ``'open'``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(c) -> Column:
    """Trim surrounding white space (including tabs) and upper-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
