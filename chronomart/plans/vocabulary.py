"""Business definitions shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from chronomart.functions.bands import label_bands
from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import utc_hour

# Status IDs of the normal order lifecycle, keyed by the names used in report columns.
STATUS_IDS = {
    "unfulfilled": 10001,
    "collected": 10002,
    "shipped": 10003,
    "arrived": 10004,
    "received": 10005,
    "returned": 10006,
    "closed": 10007,
}

# Age groups in years (YA: young adult, MA: middle-aged) and the fallback label for other ages.
AGE_GROUPS = {"child": (0, 12), "teen": (13, 19), "YA": (20, 34), "MA": (35, 49)}
OTHER_AGE_GROUP = "OA"

# Hour range of each time-of-day band.
HOUR_BANDS = {
    "night": (0, 4),
    "morning": (5, 9),
    "afternoon": (10, 16),
    "evening": (17, 23),
}


def age_group(age_col: str) -> Column:
    return label_bands(col(age_col), AGE_GROUPS, OTHER_AGE_GROUP)


def hour_band(timestamp_col: str) -> Column:
    return label_bands(utc_hour(timestamp_col), HOUR_BANDS)


def filter_undeleted(history: DataFrame, *required_cols: str) -> DataFrame:
    """Return versions that are not flagged as deleted and have no nulls in ``required_cols``."""
    return history.filter(~col("deleted_flg") & all_not_null(*required_cols))


def final_statuses(status_versions: DataFrame) -> DataFrame:
    """Return the ``status_id`` of each status that can only transition to itself."""
    is_final = col("next_status_list") == array("status_id")
    return status_versions.filter(is_final).select("status_id")
