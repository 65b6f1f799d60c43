"""Reports for planning spend: credit moved off channels nobody can buy, cohorts, projected totals, fitted weights."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import kpis
from touchcredit.operators import journeys, reporting

WEIGHTS = "pairs bigint, wi double, wh double, wc double, rmse double, rmse_equal double"


def redistribute(scored: DataFrame, givers: list[str]) -> DataFrame:
    """Journey rows whose credit on the channels ``givers`` went to the other sessions of the journey.

    They get it in proportion to their own credit, or equally if they have none. A
    journey with nothing but givers keeps its credit.
    """
    gives = F.lower("channel_name").isin([g.lower() for g in givers])
    taken, rest = F.when(gives, F.col("ihc")), F.when(~gives, F.col("ihc"))
    rows = journeys.with_conversion_facts(scored, [
        F.coalesce(F.sum(taken), F.lit(0.0)).alias("_taken"), F.coalesce(F.sum(rest), F.lit(0.0)).alias("_rest"),
        F.count(rest).alias("_others")])
    more = F.when(F.col("_rest") > 0, F.col("_taken") * F.col("ihc") / F.col("_rest")).otherwise(
        F.col("_taken") / F.col("_others"))
    ihc = F.when(F.col("_others") == 0, F.col("ihc")).when(gives, F.lit(0.0)).otherwise(F.col("ihc") + more)
    return rows.withColumn("ihc", ihc).drop("_taken", "_rest", "_others")


def monday(day) -> F.Column:
    return F.date_sub(F.next_day(day, "MON"), 7)


def cohort_payback(sessions: DataFrame, conversions: DataFrame, costs: DataFrame) -> DataFrame:
    """Per cohort of visitors (channel and week of their first session) and week since: what they cost and earned so far.

    Visits are summed per visitor and week before they meet the cohorts, so a
    visitor with very many sessions is as light as any other.
    """
    first = sessions.groupBy("user_id").agg(F.min(F.struct("ts", "session_id", "channel_name")).alias("first")).select(
        "user_id", "first.ts", "first.channel_name", monday(F.to_date("first.ts")).alias("week"))
    visits = sessions.join(costs, "session_id", "left").groupBy("user_id", monday(F.to_date("ts")).alias("at")).agg(
        F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost")).withColumn("revenue", F.lit(0.0)).withColumn("buys", F.lit(False))
    orders = conversions.select("user_id", F.col("ts").alias("bought"), "revenue").join(first, "user_id").where(
        "bought >= ts").groupBy("user_id", monday(F.to_date("bought")).alias("at")).agg(
        F.sum("revenue").alias("revenue")).withColumn("cost", F.lit(0.0)).withColumn("buys", F.lit(True))
    cohort = ["channel_name", "week"]
    weeks = visits.unionByName(orders).join(first, "user_id").withColumn(
        "age", (F.datediff("at", "week") / 7).cast("int"))
    # A visitor is a new buyer in the first week with an order.
    buyers = weeks.where("buys").groupBy("user_id", *cohort).agg(F.min("age").alias("age")).groupBy(*cohort, "age").agg(
        F.count(F.lit(1)).alias("new"))
    so_far = Window.partitionBy(*cohort).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far).alias(c)
    return (weeks.groupBy(*cohort, "age").agg(F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
            .join(buyers, [*cohort, "age"], "left").join(first.groupBy(*cohort).agg(F.count(F.lit(1)).alias("visitors")), cohort)
            .select("channel_name", F.date_format("week", "yyyy-MM-dd").alias("week"), "age", "visitors",
                    F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("buyers"), total("cost"), total("revenue")))


def projected_report(report: DataFrame, scored: DataFrame, conversions: DataFrame) -> DataFrame:
    """Report rows with the orders and revenue they will have once later purchases are credited.

    ``growth(k)`` is how much credit grows from ``k`` to ``k + 1`` days after the
    session, over all dates old enough to show it. A date still has the growth of all days ahead of it.
    """
    spark = report.sparkSession
    end = conversions.agg(F.max("conv_date")).first()[0]
    age = F.greatest(F.datediff(F.lit(end).cast("date"), F.to_date("date")), F.lit(0))
    by_lag = scored.groupBy(F.col("event_date").alias("date"), F.datediff("conv_date", "event_date").alias("lag")).agg(
        F.sum("ihc").alias("ihc")).withColumn("age", age).withColumn("from", F.greatest(F.col("lag") - 1, F.lit(0)))
    steps = by_lag.where("age > from").select("lag", "ihc", F.explode(F.sequence(F.col("from"), F.col("age") - 1)).alias("k"))
    growth = {r.k: r.later / r.before if r.before else 1.0 for r in steps.groupBy("k").agg(
        F.sum("ihc").alias("later"), F.sum(F.when(F.col("lag") <= F.col("k"), F.col("ihc"))).alias("before")).collect()}
    factors, factor = [], 1.0
    for k in range(max(growth, default=-1), -1, -1):  # a row a day
        factor *= max(growth.get(k, 1.0), 1.0)
        factors.append((k, factor))
    table = spark.createDataFrame(factors, "age int, factor double")
    rows = report.withColumn("age", age).join(F.broadcast(table), "age", "left").withColumn(
        "factor", F.coalesce("factor", F.lit(1.0)))
    rows = rows.select("channel_name", "date", "cost", "factor", (F.col("ihc") * F.col("factor")).alias("projected_ihc"),
                       (F.col("ihc_revenue") * F.col("factor")).alias("projected_revenue"))
    return rows.select("*", kpis.cost_per_order("cost", "projected_ihc").alias("CPO"),
                       kpis.return_on_ad_spend("projected_revenue", "cost").alias("ROAS"))


def best_weights(products: np.ndarray, with_target: np.ndarray) -> np.ndarray:
    """Weights that are not negative and sum to 1 with the least squared error, and of those the most even.

    The solution is, for some set of weights that are not 0, the best one without
    regard to signs, so all sets are tried.
    """
    found = []
    for size in (1, 2, 3):
        for chosen in map(list, combinations(range(3), size)):
            even = np.full(size, 1 / size)
            free = np.linalg.svd(np.ones((1, size)))[2][1:].T  # directions that keep the sum
            g, b = products[np.ix_(chosen, chosen)], with_target[chosen]
            part = even + free @ np.linalg.pinv(free.T @ g @ free, rcond=1e-9) @ free.T @ (b - g @ even) if size > 1 else even
            if (part >= -1e-12).all():
                w = np.zeros(3)
                w[chosen] = np.maximum(part, 0)
                found.append((round(float(w @ products @ w - 2 * w @ with_target), 12), float(w @ w), tuple(w)))
    return np.array(min(found)[2])


def fit_scorer_weights(scores: DataFrame, attribution: DataFrame) -> DataFrame:
    """One row: the weights that bring the built-in model closest to stored credit, and how close that is.

    Spark sums the products of the components and the credit; ten numbers are left to solve for.
    """
    parts = ("initializer", "holder", "closer")
    pairs = attribution.select(F.col("conv_id").alias("conversion_id"), "session_id", F.col("ihc").alias("stored")).join(
        scores.select("conversion_id", "session_id", *parts), ["conversion_id", "session_id"])
    columns = (*parts, "stored")
    sums = pairs.agg(F.count(F.lit(1)).alias("pairs"), *(
        F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in columns for b in columns)).first()
    spark = scores.sparkSession
    if not sums.pairs:
        return spark.createDataFrame([(0, None, None, None, None, None)], WEIGHTS)
    mean = np.array([[sums[f"{a}_{b}"] for b in columns] for a in columns]) / sums.pairs
    error = lambda w: float(np.sqrt(max(np.array([*w, -1]) @ mean @ np.array([*w, -1]), 0)))
    weights, equal = best_weights(mean[:3, :3], mean[:3, 3]), np.full(3, 1 / 3)
    return spark.createDataFrame([(sums.pairs, *map(float, weights), min(error(weights), error(equal)), error(equal))], WEIGHTS)
