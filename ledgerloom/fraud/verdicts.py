"""Investigator verdicts from fraud reviews."""

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest verdict for each transaction, ignoring open reviews.

    A transaction missing from the result is unlabeled, not confirmed legitimate.
    """
    return (
        reviews.where("is_fraud IS NOT NULL")
        .groupBy("tno")
        .agg(*named_exprs(is_fraud="max_by(is_fraud, review_no)"))
    )
