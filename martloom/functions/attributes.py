"""Row-level business rules for articles and customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martloom.functions.columns import ColumnOrName, as_column

# Length of a catalogue ID. Exports that treat IDs as numbers drop the leading zeros.
ARTICLE_ID_WIDTH = 10

# Age bands: S below FIRST_ADULT_AGE, R above LAST_ADULT_AGE, otherwise A (including null ages).
AGE_BANDS = ("S", "A", "R")
FIRST_ADULT_AGE = 23
LAST_ADULT_AGE = 59

# A loyal customer's record must match these values exactly to qualify for an offer.
OFFER_CLUB_STATUS = "ACTIVE"
OFFER_NEWS_FREQUENCY = "Regularly"


def pad_article_id(article_id: ColumnOrName = "article_id") -> Column:
    """Left-pad an article ID to restore its leading zeros. Longer IDs are not truncated."""
    article_id = as_column(article_id)
    return F.lpad(
        article_id,
        F.greatest(F.length(article_id), F.lit(ARTICLE_ID_WIDTH)),
        F.lit("0"),
    )


def age_band(age: ColumnOrName = "age") -> Column:
    """Map an age in whole years to its age band."""
    age = as_column(age)
    young, adult, retired = AGE_BANDS
    return (
        F.when(age < FIRST_ADULT_AGE, young)
        .when(age > LAST_ADULT_AGE, retired)
        .otherwise(adult)
    )


def is_active_member() -> Column:
    """Whether ``club_member_status`` allows an offer; never null."""
    return F.col("club_member_status").eqNullSafe(OFFER_CLUB_STATUS)


def is_offer_eligible() -> Column:
    """Whether club status and ``fashion_news_frequency`` both allow an offer; never null."""
    return is_active_member() & F.col("fashion_news_frequency").eqNullSafe(
        OFFER_NEWS_FREQUENCY
    )


def offer_flag(customer_loyalty: ColumnOrName = "customer_loyalty") -> Column:
    """Return 1 for a loyal customer who is eligible for an offer, otherwise 0."""
    return ((as_column(customer_loyalty) == 1) & is_offer_eligible()).cast("int")
