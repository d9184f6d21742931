"""Follow links from row to row to where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import write_scratch


def _doubled(moving: DataFrame, known: DataFrame) -> DataFrame:
    """``moving`` rows carried on by as many steps as the row that they have reached has gone itself."""
    on = known.select(F.col("node").alias("_node"), F.col("end").alias("_end"), F.col("steps").alias("_steps"), F.col("lowest").alias("_lowest"))
    return moving.join(on, moving["end"] == on["_node"], "left").select(
        "node", F.coalesce("_end", "end").alias("end"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
        F.least("lowest", "_lowest").alias("lowest"), F.col("_node").isNotNull().alias("open"))


def chain_ends(links: DataFrame) -> DataFrame:
    """Return ``node``, ``end`` and ``steps`` for every row of ``links`` (``node``, ``next``).

    ``node`` is unique and neither column is NULL.  ``end`` is the last node
    reached, ``steps`` the number of links to it.  A loop ends at its smallest
    node, whose own link is ignored; that node gets no row.

    Every pass doubles the distance covered, so a chain of a thousand links
    takes ten.  Each writes its result, which a lost executor rereads.
    """
    state = links.select("node", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.col("node").alias("lowest"),
                         F.lit(True).alias("open"))
    state, before, reach = write_scratch(state, "chains"), None, 1
    while True:
        state = write_scratch(_doubled(state.where("open"), state).unionByName(state.where("not open")), "chains")
        left, reach = state.where("open").count(), reach * 2
        if left == before or left == 0:
            break
        # Some node of every longer chain would have ended in this pass, so equal counts mean that only loops are left.
        before = left
    done = state.where("not open").select("node", "end", "steps")
    if left == 0:
        return done
    looping = state.where("open")
    while reach < left:  # until every row has left its way into the loop behind
        looping, reach = write_scratch(_doubled(looping, looping), "loops"), reach * 2
    inside = looping.select(F.col("end").alias("node")).distinct()
    heads = looping.join(inside, "node", "left_semi").where(F.col("node") == F.col("lowest")).select("node")
    rest = links.join(looping.select("node"), "node", "left_semi").join(heads, "node", "left_anti")
    return done.unionByName(chain_ends(rest))
