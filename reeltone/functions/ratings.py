"""Column expressions for star ratings, genres and prediction errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltone.functions.numeric import clip, zero_if_tiny

# Valid ratings: 0.5 to 5 in half-star steps.
RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]

# Additive sufficient statistics for the correlation of two movies over their common raters.
MOMENTS = ("n_common", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def is_valid_rating(rating: Column) -> Column:
    """Check whether ``rating`` is on the rating scale; false for null and NaN."""
    return rating.isNotNull() & rating.isin(RATING_SCALE)


def clip_to_scale(prediction: Column) -> Column:
    """Clip ``prediction`` to the range of the rating scale."""
    return clip(prediction, RATING_SCALE[0], RATING_SCALE[-1])


def to_half_stars(rating: Column) -> Column:
    """Encode a valid rating as a ``tinyint`` count of half stars, so that sums are exact."""
    return (rating * 2).cast("tinyint")


def parse_genres(genres: Column) -> Column:
    """Split a ``|``-delimited string into distinct, non-empty genres without normalizing them."""
    return F.array_remove(F.array_distinct(F.split(genres, r"\|")), "")


def moment_terms(stars_a: Column, stars_b: Column) -> dict[str, Column]:
    """Return one common rater's contribution to each of :data:`MOMENTS`."""
    a, b = stars_a.cast("int"), stars_b.cast("int")
    return dict(zip(MOMENTS, (F.lit(1), a, b, a * a, b * b, a * b), strict=True))


def pearson(moments: Column) -> Column:
    """Compute the Pearson correlation from a struct of :data:`MOMENTS`.

    Returns null if either side has zero variance. The moments are integers, so zero covariance
    gives exactly 0. The built-in ``corr`` leaves a rounding error of either sign in that case,
    which would make uncorrelated movies neighbours.
    """
    n, a, b, aa, bb, ab = (moments[name].cast("double") for name in MOMENTS)
    variance_product = (n * aa - a * a) * (n * bb - b * b)
    correlation = (n * ab - a * b) / F.sqrt(variance_product)
    return F.when(
        variance_product > 0, F.greatest(F.lit(-1.0), F.least(correlation, F.lit(1.0)))
    )


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate function: weighted mean clipped to the values' range. Weights must be positive."""
    mean = F.sum(F.col(value_col) * F.col(weight_col)) / F.sum(weight_col)
    return clip(mean, F.min(value_col), F.max(value_col))


def percentage_error(rating: Column, prediction: Column) -> Column:
    """Return the absolute percentage error, or null if the true rating is 0."""
    return zero_if_tiny(F.try_divide(100 * F.abs(rating - prediction), rating))


def root_mean_square(error: Column) -> Column:
    """Aggregate function: root mean square of the non-null errors."""
    return F.sqrt(F.avg(error * error))
