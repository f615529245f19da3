"""Group near duplicates into connected components without materialising all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from eventlake.operators.graphs import connected_components
from eventlake.operators.joins import lookup


class UnionFind:
    """Vectorised union-find over the integers in ``range(size)``.

    Lets a task reduce its edges to a spanning forest: a million edges among a thousand rows
    become at most 999.
    """

    def __init__(self, size: int) -> None:
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        root = self._root
        while (is_disjoint := root[left] != root[right]).any():
            left = root[left[is_disjoint]]
            right = root[right[is_disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := root[root], root):
                root[:] = grandparents

    def roots(self) -> np.ndarray:
        """Return each element's root, which is the smallest member of its set."""
        return self._root


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``first_id`` each ``node`` reaches via edges ``(a, b)``.

    Connected nodes also share a ``label``, which distinguishes components even if ids are
    duplicated or null.
    """
    labelled_nodes = lookup(nodes, connected_components(edges), ["node"], "left")
    labelled_nodes = labelled_nodes.withColumn("label", coalesce("label", "node"))
    component_ids = labelled_nodes.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(labelled_nodes, component_ids, ["label"])
