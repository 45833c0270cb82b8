"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b), the smallest id that it is linked to, over any number of links.

    Returns id and component. Each round takes the smallest component of the neighbours and
    then that component's own component, so the distance covered about doubles. A vertex
    with very many links costs one row for each link, never a list.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("of")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, F.col("id") == F.col("of")).select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        further = labels.select(F.col("id").alias("of"), F.col("component").alias("further"))
        jumped = stored(hooked.join(further, F.col("component") == F.col("of")).select("id", "old", F.least("component", "further").alias("component")), "components")
        labels = jumped.select("id", "component")
        if jumped.where("old <> component").isEmpty():
            return labels
