"""Follow cursor-paged API responses as chains.

A chain is all responses of one (run, user, endpoint, account) request
series.  It starts at the response sent without a page token; the next page
is the response whose page token equals this body's next-page token.  A
chain stops at a body without a next token (done), at an error response, at
a token with no response (``missing_page``) or at a token already used in
the chain (``repeated_token``).

The walk advances every chain one page per step, all chains at once, over a
compact link table (keys, token, next token, error flag, fetch id) that
holds no response bodies.  Each step is one join of the current frontier
with that table, so the number of steps is the length of the longest chain
and the work per step is the number of live chains.  The frontier is
checkpointed every step so plans stay small and a lost executor only
recomputes one step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


@dataclass
class ChainWalk:
    pages: DataFrame      # chain keys, fetch_id, page_num (position in chain from 0)
    failures: DataFrame   # chain keys, fetch_id, reason, detail (the token)


def _same_chain(left: str, right: str, keys: list[str]):
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def follow_chains(links: DataFrame, keys: list[str]) -> ChainWalk:
    """Walk every chain of ``links``.

    ``links`` has the chain ``keys`` plus ``fetch_id``, ``page_token``
    (NULL on the first page), ``next_token`` (NULL when none) and
    ``is_error``; one row per distinct request.
    """
    link_cols = [*keys, "fetch_id", "page_token", "next_token", "is_error"]
    table = cut_lineage(links.select(*link_cols))
    frontier = cut_lineage(
        table.filter(F.col("page_token").isNull())
        .select(*keys, "fetch_id", "next_token", "is_error",
                F.lit(0).alias("page_num"),
                F.array().cast("array<string>").alias("used")))
    reached: list[DataFrame] = []
    failures: list[DataFrame] = []
    step = 0
    while True:
        reached.append(frontier.select(*keys, "fetch_id", "page_num", "is_error"))
        moving = frontier.filter(~F.col("is_error") & F.col("next_token").isNotNull())
        repeated = moving.filter(F.array_contains("used", F.col("next_token")))
        failures.append(repeated.select(*keys, "fetch_id", F.lit("repeated_token").alias("reason"),
                                        F.col("next_token").alias("detail")))
        going = moving.filter(~F.array_contains("used", F.col("next_token"))).alias("f")
        nxt = table.alias("t")
        joined = going.join(nxt, _same_chain("f", "t", keys)
                            & (F.col("t.page_token") == F.col("f.next_token")), "left")
        failures.append(joined.filter(F.col("t.fetch_id").isNull()).select(
            *[F.col(f"f.{k}").alias(k) for k in keys], F.col("f.fetch_id").alias("fetch_id"),
            F.lit("missing_page").alias("reason"), F.col("f.next_token").alias("detail")))
        frontier = cut_lineage(joined.filter(F.col("t.fetch_id").isNotNull()).select(
            *[F.col(f"f.{k}").alias(k) for k in keys],
            F.col("t.fetch_id").alias("fetch_id"), F.col("t.next_token").alias("next_token"),
            F.col("t.is_error").alias("is_error"), (F.col("f.page_num") + 1).alias("page_num"),
            F.array_union(F.col("f.used"), F.array(F.col("f.next_token"))).alias("used")))
        step += 1
        if frontier.isEmpty():
            break
    pages = reduce(DataFrame.unionByName, reached)
    return ChainWalk(pages=pages, failures=reduce(DataFrame.unionByName, failures))
