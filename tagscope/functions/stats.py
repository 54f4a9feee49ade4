"""Statistics of counts as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_likelihood_ratio(both: Column, row: Column, column: Column, total: Column) -> Column:
    """Log-likelihood ratio of a two-by-two table, from the count of its first cell, that cell's row and column, and all.

    Counts are taken as doubles, since their products pass 64 bits.
    """
    both, row, column, total = (c.cast("double") for c in (both, row, column, total))
    cells = [(both, row, column), (row - both, row, total - column), (column - both, total - row, column),
             (total - row - column + both, total - row, total - column)]
    parts = [F.when(seen == 0, 0.0).otherwise(seen * F.ln(seen / (r * c / total))) for seen, r, c in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])
