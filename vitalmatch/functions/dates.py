"""Date parsing for dirty strings. Malformed input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalmatch.functions.text import matches_pattern

# Spark's cast also accepts signed years, year zero and years of up to seven digits.
_STARTS_WITH_YEAR = r"\A\s*(?!0000)[0-9]{4}(?![0-9])"


def read_date(text: Column | str) -> Column:
    """Parse ``yyyy-m-d``, zero-padded or not, ignoring surrounding whitespace and any time part.

    A bare ``yyyy`` or ``yyyy-m`` resolves to its first day. Other formats and invalid dates
    return null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_STARTS_WITH_YEAR), text.try_cast("date"))


def join_date_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Join year, month and day with dashes, without padding or validation; null if any is null.

    Partial dates such as ``1950-99-99`` stay strings because they can still score by edit distance.
    """
    dash = F.lit("-")
    return F.concat(year, dash, month, dash, day)


def unpack_date(packed: Column | str) -> Column:
    """Convert an eight-digit ``MMddyyyy`` date to a ``yyyy-MM-dd`` string, or null if invalid."""
    iso_date = join_date_parts(
        F.substring(packed, 5, 4), F.substring(packed, 1, 2), F.substring(packed, 3, 2)
    )
    return F.when(
        matches_pattern(packed, "[0-9]{8}") & read_date(iso_date).isNotNull(), iso_date
    )
