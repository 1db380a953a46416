"""Text cleansing for comma-separated exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (controls, tab, line breaks, space) at either end.
EDGE_BLANKS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def sanitize_text(col: Column | str) -> Column:
    """Strip U+0000..U+0020 at both ends, then turn every ',' into '.'.

    Null stays null; blank-only text becomes ''. Inner white space, case and
    characters above U+0020 are kept, and applying it twice changes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(c, EDGE_BLANKS, ""), ",", ".")
