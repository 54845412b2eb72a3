"""Columns that a job doesn't need, put away while it runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_only_text(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `work` to doc_id and text, with all other columns of `docs` in one struct.

    So no column of `docs` can clash with one that `work` adds. Returns the rows that `work` does,
    with the columns of `docs`.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(0)
    done = work(docs.select("doc_id", "text", packed.alias("others")))
    return done.select(*[F.col(f"others.`{c}`") if c in others else F.col(c) for c in docs.columns])
