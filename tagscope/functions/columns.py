"""Column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are computed exactly once per row.

    Filters on a derived column are normally pushed below the projection that
    defines it, which copies the defining expression into the filter. For an
    expensive expression, such as parsing a JSON line, that means parsing it
    again for every reference. Producing the columns from a one-element
    generator keeps them as computed values that later steps only read.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select("*", F.inline(packed))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small derived tables (such as counts per tag) that a plan reads more
    than once, so the large input behind them is scanned a single time.
    """
    from ..session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
