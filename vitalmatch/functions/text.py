"""Name and address parsing. Unless noted, whitespace and case are preserved and nulls propagate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(text: Column | str) -> Column:
    """Return the text before the first space (empty for a leading space), or all of it if none."""
    return F.substring_index(text, " ", 1)


def split_tokens(text: Column | str, count: int) -> list[Column]:
    """Return the first ``count`` space-delimited tokens, keeping empty ones and padding with null."""
    tokens = F.split(text, " ", count + 1)
    return [F.get(tokens, index) for index in range(count)]


def second_token(text: Column | str) -> Column:
    """Return the token after the first space, such as the street name in ``12 OAK ST``."""
    return split_tokens(text, 2)[1]


def initial(name: Column | str) -> Column:
    """Return the first character of a name."""
    return F.substring(name, 1, 1)


def zip5(zip_code: Column | str) -> Column:
    """Return a ZIP code without its four-digit extension."""
    return F.substring(zip_code, 1, 5)


def house_number(address: Column | str) -> Column:
    """Return the first token of an address if it is empty or all digits, otherwise null."""
    token = first_token(address)
    return F.when(matches_pattern(token, "[0-9]*"), token)


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression; false for null."""
    return F.coalesce(F.rlike(text, F.lit(rf"\A(?:{pattern})\z")), F.lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def cause_code(text: Column | str) -> Column:
    """Trim and uppercase a cause-of-death code, returning null if the result is empty."""
    return null_if_empty(F.upper(F.trim(text)))
