"""Column expressions that classify edges by the sign of their weight.

The magnitude is ignored. Spark orders NaN above every number, so the positivity checks exclude it
explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WEIGHT = 1.0


def is_positive(weight: Column) -> Column:
    """Return whether an edge counts as "similar" in gains and costs: weight >= 0 and not NaN."""
    return ~F.isnan(weight) & (weight >= 0)


def is_strictly_positive(weight: Column) -> Column:
    """Return whether an edge makes its endpoints neighbors: weight > 0 and not NaN."""
    return ~F.isnan(weight) & (weight > 0)


def sign_of(weight: Column) -> Column:
    """Return 1 for a positive edge and -1 otherwise, as a tinyint."""
    return F.when(is_positive(weight), 1).otherwise(-1).cast("tinyint")


def is_disagreement(weight: Column, same_cluster: Column) -> Column:
    """Return whether an edge is positive between clusters or negative within a cluster."""
    return is_positive(weight) != same_cluster


def is_agreement(weight: Column, same_cluster: Column) -> Column:
    """Return whether an edge agrees with the clustering. Zero and NaN weights never agree."""
    return F.when(same_cluster, is_strictly_positive(weight)).otherwise(weight < 0)
