"""Column expressions that derive sentiment from star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.numbers import is_finite

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")

# Rating thresholds for positive and negative reviews; both are inclusive.
MIN_POSITIVE_RATING = 3.5
MAX_NEGATIVE_RATING = 2.5


def sentiment(rating: Column | str = "rating") -> Column:
    """Map a numeric or string rating to a sentiment label; null unless it is a finite number."""
    stars = (F.col(rating) if isinstance(rating, str) else rating).try_cast("double")
    label = (
        F.when(stars >= MIN_POSITIVE_RATING, POSITIVE)
        .when(stars <= MAX_NEGATIVE_RATING, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    return F.when(is_finite(stars), label)


def sentiment_counts(label: Column) -> list[Column]:
    """Return the ``positive_count``, ``neutral_count`` and ``negative_count`` aggregates."""
    return [F.count_if(label == name).alias(f"{name}_count") for name in SENTIMENTS]
