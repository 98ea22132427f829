"""Connected components of a graph given as an edge list."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import join_dimension
from doorstep.sources.stored import scratch_table
from doorstep.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node that ``input_edges`` (``node``, ``other``) connects to another.

    A component's id is that of one of its members. Each iteration contracts every node into the one with
    the lowest hash among itself and its neighbours. Hashes are unordered along a path, so paths shrink
    geometrically, and a star of any size collapses in two iterations. No task has to hold a whole
    component or all neighbours of a node.
    """
    with ExitStack() as stack:
        # A checkpoint inherits its plan's size estimate, which each iteration's joins would cube until planning stalls.
        def write_scratch(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(input_edges.sparkSession, df))

        edges, label_history = write_scratch(_symmetrise_edges(input_edges)), []
        while not edges.isEmpty():
            neighbours = edges.select(
                "node", F.explode(F.array("node", "other")).alias("near")
            )
            labels = write_scratch(
                neighbours.groupBy("node").agg(
                    F.min_by("near", F.xxhash64("near")).alias("component")
                )
            )
            label_history.append(labels)
            canonical_edges = edges.filter(F.col("node") < F.col("other"))
            edges = write_scratch(
                _symmetrise_edges(
                    _relabel_and_reverse_edges(
                        _relabel_and_reverse_edges(canonical_edges, labels), labels
                    )
                )
            )

        components = (
            label_history.pop() if label_history else edges.toDF("node", "component")
        )
        for labels in reversed(label_history):
            merged = join_dimension(
                labels, components.toDF("component", "merged"), "component"
            )
            components = merged.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        return materialize(components)


def _relabel_and_reverse_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        join_dimension(edges, labels, "node", "inner")
        .select("other", "component")
        .toDF("node", "other")
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "other")
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(F.inline(F.array(forward, reverse)))
        .distinct()
    )
