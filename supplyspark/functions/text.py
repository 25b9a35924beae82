"""Text clean-up for codes and names.

Source systems pad and lower-case codes.  A code is compared after removing
plain spaces (U+0020) at both ends and upper-casing; tabs and no-break
spaces are data and are kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Remove plain spaces at both ends, keeping every other character."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(" "))


def code(c: Column | str) -> Column:
    """Conform a code: plain spaces trimmed at both ends, then upper-cased."""
    return F.upper(trim_spaces(c))
