"""Min-max normalisation, which makes measures of different units comparable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, nanvl

from tiffin.schemas import MEASURES


def normalise(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add a ``<measure>_norm`` column for each measure, min-max scaled to [0, 1].

    A single aggregation computes all bounds. Nulls are preserved, except that a constant or
    all-null measure is scaled to 0 in every row.
    """
    values = [nanvl(measure, lit(None)) for measure in measures]
    measure_bounds = rows.agg(
        *(array(F.min(value), F.max(value)) for value in values)
    ).first()
    return rows.withColumns(
        {
            f"{name}_norm": _min_max_scale(col(name), *bounds)
            for name, bounds in zip(measures, measure_bounds)
        }
    )


def _min_max_scale(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return lit(0.0)
    return (value - min_value) / (max_value - min_value)
