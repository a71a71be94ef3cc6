"""Purchase restrictions registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restriction_text(restrictions: DataFrame) -> DataFrame:
    """Per entity: number of rule lines and the rules joined by newlines (null when none).

    Lines are joined in text order so the result does not depend on file order.
    """
    return restrictions.groupBy("entity_id").agg(
        F.count("restrictions").cast("int").alias("n_lines"),
        F.sort_array(F.collect_list("restrictions")).alias("_lines"),
    ).select(
        "entity_id",
        "n_lines",
        F.when(F.col("n_lines") > 0, F.array_join("_lines", "\n")).alias("text"),
    )
