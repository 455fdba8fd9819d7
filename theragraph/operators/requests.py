"""Helpers for the lookup request log, which may contain duplicate deliveries and raw, user-typed arguments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from theragraph.functions.text import strip_white_space

PROFILE_COMMAND = "profile"
NAME_COMMAND = "name"
CANDIDATES_COMMAND = "candidates"
COMMANDS = (PROFILE_COMMAND, NAME_COMMAND, CANDIDATES_COMMAND)


def strip_arguments(requests: DataFrame) -> DataFrame:
    """Trim whitespace from `argument` and convert blank values to null."""
    return requests.withColumn(
        "argument", nullif(strip_white_space("argument"), lit(""))
    )


def requests_for(requests: DataFrame, *commands: str) -> DataFrame:
    """Filter requests to the given commands and trim their arguments."""
    return strip_arguments(requests.filter(col("command").isin(*commands)))


def requested_arguments(requests: DataFrame, *commands: str) -> DataFrame:
    """Return the distinct non-blank `argument` values for the given commands."""
    return (
        requests_for(requests, *commands)
        .select("argument")
        .filter("argument is not null")
        .distinct()
    )
