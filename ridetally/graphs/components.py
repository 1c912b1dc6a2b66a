"""Connected components of an undirected graph of locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import StagingTables, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``locationid`` with the minimum id in its connected ``component``.

    ``edges`` must pair each ``locationid`` with itself and with every ``neighbour``. Label
    propagation uses pointer jumping (reading a label's own label) to converge faster on chains.
    """
    edges = stage(edges.select("locationid", "neighbour"))
    labels = edges.groupBy("locationid").agg(F.min("neighbour").alias("component"))
    staging = StagingTables(edges.sparkSession)
    while True:
        propagated = staging.write(
            edges.union(labels)
            .join(broadcast_if_small(labels.toDF("neighbour", "seen")), "neighbour")
            .groupBy("locationid")
            .agg(F.min("seen").alias("component"), F.max("seen").alias("greatest_seen"))
        )
        labels = propagated.drop("greatest_seen")
        if propagated.filter("component != greatest_seen").isEmpty():
            return labels
