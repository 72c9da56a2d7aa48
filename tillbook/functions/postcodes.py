"""Numeric conversion and bucketing of postcodes for VAT range lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, regexp_replace, substring, when

from tillbook.policy import NO_POSTCODE

_MAX_DIGITS = 18
MAX_POSTCODE_NUMBER = 10**_MAX_DIGITS - 1

# `postcode_bucket` yields one bucket for negative numbers, 100 for 0-99 and 90 per additional digit.
NUM_POSTCODE_BUCKETS = 1 + 100 + 90 * 17


def postcode_number(postcode: Column) -> Column:
    """Parse a postcode's ASCII digits as one integer. Return -1 if it has none, or null if it has more than 18."""
    digits = regexp_replace(coalesce(postcode, lit("")), "[^0-9]+", "")
    return when(digits == "", NO_POSTCODE).when(
        length(digits) <= _MAX_DIGITS, digits.try_cast("bigint")
    )


def postcode_bucket(number: Column) -> Column:
    """Bucket a numeric postcode by length and first two digits. The mapping is monotonically non-decreasing."""
    digits = number.cast("string")
    bucket = (length(digits) - 2) * 90 + substring(digits, 1, 2).cast("int")
    return when(number < 0, -1).when(number < 100, number).otherwise(bucket).cast("int")
