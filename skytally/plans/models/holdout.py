"""Time-based train/test split, so models are evaluated on later data as in production."""

from datetime import date

from pyspark.sql import DataFrame

from skytally.functions.dates import flight_date, has_valid_date

CUTOFF_DATE = date(2008, 7, 1)


def split_train_test(flights: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split flights into train (before ``cutoff``) and test sets, dropping invalid dates."""
    valid_df = flights.filter(has_valid_date())
    return valid_df.filter(flight_date() < cutoff), valid_df.filter(
        flight_date() >= cutoff
    )
