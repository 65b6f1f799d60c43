"""The built-in attribution model (no external scorer).

For a journey of ``n`` sessions ordered by ``(ts, session_id)``:

* ``initializer`` is 1 for the first session, else 0;
* ``holder`` is ``1/h`` for each of the ``h`` sessions with
  ``holder_engagement = 1``; with none, ``1/n`` for every session;
* ``closer`` is ``1/c`` for each of the ``c`` sessions with
  ``closer_engagement = 1``; with none, 1 for the converting session;
* ``ihc = (wi*initializer + wh*holder + wc*closer) / (wi + wh + wc)``.

Each component sums to 1 over a journey, so ``ihc`` does too. A flag counts only
when it equals 1; ``impression_interaction`` has no effect. Everything is a
column expression over the per-conversion facts of
:func:`touchcredit.operators.journeys.journey_detail`: no UDF and no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WEIGHTS = (1.0, 1.0, 1.0)


def score(detail: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``initializer``, ``holder``, ``closer`` and ``ihc`` to journey detail rows."""
    wi, wh, wc = (float(w) for w in weights)
    total = wi + wh + wc
    if total <= 0:
        raise ValueError("weights must have a positive sum")
    n = F.col("n").cast("double")
    holder = F.when(F.col("n_holder") > 0,
                    F.when(F.col("holder_engagement") == 1, 1.0 / F.col("n_holder")).otherwise(0.0)
                    ).otherwise(1.0 / n)
    closer = F.when(F.col("n_closer") > 0,
                    F.when(F.col("closer_engagement") == 1, 1.0 / F.col("n_closer")).otherwise(0.0)
                    ).otherwise(F.col("conversion").cast("double"))
    scored = (
        detail.withColumn("initializer", F.col("is_first").cast("double"))
        .withColumn("holder", holder.cast("double"))
        .withColumn("closer", closer.cast("double"))
    )
    ihc = (F.lit(wi) * F.col("initializer") + F.lit(wh) * F.col("holder")
           + F.lit(wc) * F.col("closer")) / F.lit(total)
    return scored.withColumn("ihc", ihc)


def native_scores(scored: DataFrame) -> DataFrame:
    return scored.select(
        F.col("conv_id").alias("conversion_id"),
        "session_id",
        "initializer",
        "holder",
        "closer",
        "ihc",
    )


def native_attribution(scored: DataFrame) -> DataFrame:
    """Rows for the attribution table: ``conv_id, session_id, ihc``."""
    return scored.select("conv_id", "session_id", "ihc")
