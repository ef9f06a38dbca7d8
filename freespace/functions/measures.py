"""Derived measures: percentage free, rounding, labels and integer ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_negative(c) -> Column:
    """Negative values become 0.0; so do nulls, since ``greatest`` skips them."""
    return F.greatest(_col(c).cast("double"), F.lit(0.0))


def available_pct(available, capacity) -> Column:
    """100 x (max(available, 0) / capacity), dividing first.

    Null when capacity is 0 or null; neither rounded nor capped, so 7 of 100
    gives 7.000000000000001 and 150 of 100 gives 150.0.
    """
    return F.lit(100.0) * F.try_divide(non_negative(available), _col(capacity))


def round_half_even(c) -> Column:
    """Round to a whole number, halves to the even neighbour, as bigint."""
    return F.bround(_col(c), 0).cast("bigint")


# Marker text: "<name> - average free spaces at <hour>h: <spaces>".
LABEL_MIDDLE = " - average free spaces at "
LABEL_HOUR_SUFFIX = "h: "


def marker_label(name, hour, spaces) -> Column:
    """Map marker text; null when any part is null."""
    return F.concat(
        _col(name),
        F.lit(LABEL_MIDDLE),
        _col(hour).cast("string"),
        F.lit(LABEL_HOUR_SUFFIX),
        _col(spaces).cast("string"),
    )


INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def integer_id(text) -> Column:
    """The integer value of a facility id such as '007' or ' 7 '.

    After trimming white space an id must be an optional sign and decimal
    digits within the int range; anything else, and null, gives null.
    """
    digits = F.regexp_extract(_col(text), INTEGER_TEXT, 1)
    return F.when(_col(text).rlike(INTEGER_TEXT), digits.try_cast("int"))


LAST_DIGITS = r"^[^0-9]*([0-9]+)\s*$"


def spelled_number(text) -> Column:
    """The integer that a facility id stands for: as :func:`integer_id`, or its only digits if the id ends in them.

    'P-1' is 1; 'A1B2' and numbers beyond the int range give null.
    """
    digits = F.regexp_extract(_col(text), LAST_DIGITS, 1)
    return F.when(_col(text).rlike(INTEGER_TEXT), integer_id(text)).when(_col(text).rlike(LAST_DIGITS), digits.try_cast("int"))
