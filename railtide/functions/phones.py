"""Normalisation of phone numbers entered by passengers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtide.functions.cells import BLANKS

STORED_LENGTH = 14


def national_number(
    phone_column: str = "telephone", prefix_column: str = "prefix"
) -> Column:
    """Strip the dialling prefix and dashes from a phone number."""
    prefix_length = F.when(
        F.startswith(phone_column, prefix_column), F.length(prefix_column)
    ).otherwise(0)
    return F.replace(F.substr(phone_column, prefix_length + 1), F.lit("-"))


def clean_telephone(
    phone_column: str = "telephone", prefix_column: str = "prefix"
) -> Column:
    """Return the national number truncated to ``STORED_LENGTH``, or null if it is blank."""
    truncated = F.substring(
        national_number(phone_column, prefix_column), 1, STORED_LENGTH
    )
    return F.when(~truncated.isin(*BLANKS), truncated)
