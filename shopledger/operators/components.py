"""Connected components of an undirected graph given as an edge table.

Each round rewrites the edges in two steps. The large-star step links every
larger neighbour of a node to the smallest node around it; the small-star step
does the same for the node and its smaller neighbours. Components never merge
or split, and the edges turn into stars around the smallest node of each
component in a number of rounds that grows with the logarithm of the graph's
size, also on long chains. Each round is checkpointed, so lineage stays short
and a lost executor replays one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return (node, component) where component is the smallest node of its component.

    ``edges`` holds node ids of one comparable type; both directions are
    implied and edges with a NULL end are left out. A node that only links to
    itself is a component of its own.
    """
    work_dir(edges.sparkSession)  # checkpoints go to the session's shared folder
    given = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    given = given.selectExpr("greatest(x, y) AS a", "least(x, y) AS b").distinct().checkpoint()
    links, seen = given.where("a != b"), None
    while True:
        state = _state(links)
        if state == seen:
            break
        seen = state
        links = _small_star(_large_star(links)).checkpoint()
    own = given.selectExpr("b AS node", "b AS component")
    return (
        links.selectExpr("a AS node", "b AS component").unionByName(own)
        .groupBy("node").agg(F.min("component").alias("component"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node gets a link to the smallest of the node and its neighbours."""
    both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
    return both.join(smallest, "a").where("b > a").selectExpr("b AS a", "low AS b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours get a link to the smallest of them; links run from high to low."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b != low").selectExpr("b AS a", "low AS b")
    return moved.unionByName(smallest.selectExpr("a", "low AS b")).distinct()


def _state(links: DataFrame) -> tuple:
    """A digest of the edge set: equal before and after a round only when nothing changed."""
    return tuple(links.selectExpr(
        "count(*)", "sum(cast(xxhash64(a, b) AS decimal(38, 0)))", "bit_xor(xxhash64(b, a))"
    ).first())
