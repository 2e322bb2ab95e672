"""RFM analysis: recency, frequency and monetary value per buyer, quintile
scores, named segments and a per-segment summary.

Quintile edges are exact, linearly interpolated percentiles computed with a
distributed order-statistics pass (see ``exact_percentiles``).  The frequency
score follows the order by (Frequency, customer_id), of which only the four
buyers where it rises are looked up.  Neither step gathers all buyers into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.columns import first_match
from martlens.functions.ranking import approx_percentiles, global_row_number, grouped_exact_percentiles
from martlens.operators.sql_fragments import VALID_LINES

QUINTILE_EDGES = (0.2, 0.4, 0.6, 0.8)


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Per buyer: Recency in whole elapsed days to one day after the latest
    timestamp in the data, Frequency as line count, Monetary as spend."""
    reference = lines.agg(F.timestamp_add("DAY", F.lit(1), F.max("timestamp")).alias("_ref"))
    per_buyer = lines.groupBy("customer_id").agg(
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("Frequency"),
        F.sum("line_value").alias("Monetary"),
    )
    return per_buyer.crossJoin(F.broadcast(reference)).select(
        "customer_id",
        F.timestamp_diff("DAY", F.col("_last"), F.col("_ref")).cast("int").alias("Recency"),
        "Frequency",
        "Monetary",
    )


def _edges_below(value: Column, edges: Column) -> Column:
    return F.size(F.filter(edges, lambda e: e < value))


def _frequency_edges(metrics: DataFrame) -> DataFrame:
    """One row with ``_f_edges``: the buyers (Frequency, customer_id) after whom
    the frequency score rises, at every fifth of the order by both.

    Counts by frequency tell which frequencies hold these places; only buyers
    of those, four at most, are sorted by id.
    """
    # Few rows: distinct frequencies grow with the square root of all lines at most.
    in_order = Window.orderBy("Frequency")
    counts = metrics.groupBy("Frequency").agg(F.count(F.lit(1)).alias("_size"))
    placed = counts.select(
        "*", (F.sum("_size").over(in_order) - F.col("_size")).alias("_before"), (F.sum("_size").over(Window.partitionBy()) - 1).alias("_last")
    )
    places = F.array(*(F.expr(f"{k} * _last div 5 - _before") for k in range(1, 5)))
    held = placed.select("Frequency", "_size", F.filter(places, lambda at: (at >= 0) & (at < F.col("_size"))).alias("_places"))
    places, before = [], 0
    held = held.where(F.size("_places") > 0).orderBy("Frequency").collect()
    for row in held:
        places += [before + at + 1 for at in row["_places"]]
        before += row["_size"]
    tied = metrics.where(F.col("Frequency").isin([row["Frequency"] for row in held])).select("Frequency", "customer_id")
    ranked = global_row_number(tied, ["Frequency", "customer_id"], out_col="_r")
    # With few buyers, one can stand at several of the places.
    here = F.filter(F.array(*map(F.lit, places)).cast("array<bigint>"), lambda at: at == F.col("_r"))
    edges = ranked.select("Frequency", "customer_id", F.explode(here))
    return edges.agg(F.collect_list(F.struct("Frequency", "customer_id")).alias("_f_edges"))


def rfm_scores(metrics: DataFrame, approximate: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Scores 1-5: R and M count the quintile edges strictly below the value
    (coinciding edges never fail), F comes from the rank by (Frequency,
    customer_id).  ``approximate`` swaps exact edges for ``percentile_approx``
    on buyer tables too large for an exact pass."""
    metrics = metrics.persist()
    if approximate:
        r_edges = approx_percentiles(metrics, "Recency", QUINTILE_EDGES, accuracy).select(F.col("edges").alias("_r_edges"))
        m_edges = approx_percentiles(metrics, "Monetary", QUINTILE_EDGES, accuracy).select(F.col("edges").alias("_m_edges"))
        edges = r_edges.crossJoin(m_edges)
    else:
        cells = metrics.select(
            F.inline(
                F.array(
                    F.struct(F.lit("R").alias("column_name"), F.col("Recency").cast("double").alias("value")),
                    F.struct(F.lit("M").alias("column_name"), F.col("Monetary").cast("double").alias("value")),
                )
            )
        ).where(F.col("value").isNotNull())
        both = grouped_exact_percentiles(cells, list(QUINTILE_EDGES))
        edges = both.agg(
            F.max(F.when(F.col("column_name") == "R", F.col("edges"))).alias("_r_edges"),
            F.max(F.when(F.col("column_name") == "M", F.col("edges"))).alias("_m_edges"),
        )
    scored = metrics.crossJoin(F.broadcast(edges.crossJoin(_frequency_edges(metrics))))
    recency = F.col("Recency")
    r_score = F.when(recency.isNull(), F.lit(None)).otherwise(
        5 - _edges_below(recency.cast("double"), F.col("_r_edges"))
    )
    m_score = 1 + _edges_below(F.col("Monetary").cast("double"), F.col("_m_edges"))
    f_score = 1 + _edges_below(F.struct("Frequency", "customer_id"), F.col("_f_edges"))
    out = scored.select(
        "customer_id",
        r_score.cast("int").alias("R_Score"),
        f_score.cast("int").alias("F_Score"),
        m_score.cast("int").alias("M_Score"),
    )
    return out.select(
        "*",
        F.concat(
            F.col("R_Score").cast("string"), F.col("F_Score").cast("string"), F.col("M_Score").cast("string")
        ).alias("RFM_Score"),
        (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).alias("RFM_Total"),
    )


def rfm_segment(total: Column) -> Column:
    """Segment name from the RFM total score; null or low is 'Lost Customers'."""
    return first_match(
        [
            (total >= 13, "Champions"),
            (total >= 11, "Loyal Customers"),
            (total >= 9, "Potential Loyalists"),
            (total >= 7, "At Risk"),
            (total >= 5, "Cannot Lose Them"),
        ],
        "Lost Customers",
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """One row per buyer: RFM_Total and its segment."""
    return scores.select("customer_id", "RFM_Total", rfm_segment(F.col("RFM_Total")).alias("segment"))


def rfm_segment_summary(metrics: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: buyers, mean recency, frequency and monetary value, and
    total revenue."""
    return (
        metrics.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("Recency").alias("avg_recency"),
            F.avg("Frequency").alias("avg_frequency"),
            F.avg("Monetary").alias("avg_monetary"),
            F.sum("Monetary").alias("total_revenue"),
        )
    )


# Reference SQL (DuckDB) for the RFM operators, used by the tests.
RFM_METRICS_SQL = f"""WITH {VALID_LINES},
ref AS (SELECT max(timestamp) + INTERVAL 1 DAY AS r FROM valid)
SELECT customer_id, CAST(date_sub('day', max(timestamp), any_value(ref.r)) AS INT) AS Recency,
       count(*) AS Frequency, sum(line_value) AS Monetary
FROM valid CROSS JOIN ref GROUP BY customer_id"""

RFM_SCORES_SQL = f"""WITH m AS ({RFM_METRICS_SQL}),
e AS (SELECT quantile_cont(Recency, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(Monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM m),
s AS (SELECT m.customer_id,
        CASE WHEN Recency IS NULL THEN NULL
             ELSE 5 - len(list_filter(re, lambda x: x < Recency)) END AS R_Score,
        CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(5.0 * (row_number() OVER (ORDER BY Frequency, customer_id) - 1) / (n - 1)) AS INT)) END AS F_Score,
        1 + len(list_filter(me, lambda x: x < Monetary)) AS M_Score
      FROM m CROSS JOIN e)
SELECT customer_id, CAST(R_Score AS INT) AS R_Score, CAST(F_Score AS INT) AS F_Score,
       CAST(M_Score AS INT) AS M_Score,
       CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
       CAST(R_Score + F_Score + M_Score AS INT) AS RFM_Total
FROM s"""

RFM_SEGMENTS_SQL = f"""WITH s AS ({RFM_SCORES_SQL})
SELECT customer_id, RFM_Total,
  CASE WHEN RFM_Total >= 13 THEN 'Champions' WHEN RFM_Total >= 11 THEN 'Loyal Customers'
       WHEN RFM_Total >= 9 THEN 'Potential Loyalists' WHEN RFM_Total >= 7 THEN 'At Risk'
       WHEN RFM_Total >= 5 THEN 'Cannot Lose Them' ELSE 'Lost Customers' END AS segment
FROM s"""

RFM_SEGMENT_SUMMARY_SQL = f"""WITH m AS ({RFM_METRICS_SQL}), g AS ({RFM_SEGMENTS_SQL})
SELECT segment, count(*) AS customers, avg(Recency) AS avg_recency, avg(Frequency) AS avg_frequency,
       avg(Monetary) AS avg_monetary, sum(Monetary) AS total_revenue
FROM m JOIN g USING (customer_id) GROUP BY segment"""
