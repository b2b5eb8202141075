"""Moderators' verdicts on accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each account's latest verdict: ``user_id, reviewed_at, review_id, abusive``.

    Undecided reviews are ignored.
    """
    return (
        reviews.filter(col("abusive").isNotNull())
        .groupBy("user_id")
        .agg(F.max(struct("reviewed_at", "review_id", "abusive")).alias("latest"))
        .select("user_id", "latest.*")
    )
