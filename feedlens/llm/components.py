"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.workspace import Workspace


def connected_components(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """The smallest member of each vertex's component: ``v`` and ``root``.

    ``edges`` has two long columns, ``a`` and ``b``, in either order. Every
    round a vertex takes the smallest root among its neighbours and then that
    root's own root, which halves long paths; it ends when nothing changes.
    Only per-round counts reach the driver.
    """
    edges = space.save(edges.select("a", "b").union(edges.select("b", "a")).distinct()
                       .toDF("v", "other"), f"{name}_edges")
    roots = space.save(edges.groupBy("v").agg(F.least(F.min("other"), F.col("v")).alias("root")), f"{name}_0")
    for k in range(1, 1000):
        heard = edges.join(roots.toDF("other", "root"), "other").groupBy("v").agg(F.min("root").alias("heard"))
        near = roots.join(heard, "v").select("v", F.col("root").alias("was"), F.least("root", "heard").alias("near"))
        further = space.save(near.join(roots.toDF("near", "far"), "near")
                             .select("v", F.col("far").alias("root"), (F.col("far") < F.col("was")).alias("moved")),
                             f"{name}_{k}")
        moved = further.where("moved").limit(1).count()
        space.drop(f"{name}_{k - 1}")
        roots = further.select("v", "root")
        if not moved:
            return roots
    raise RuntimeError("components did not settle")
