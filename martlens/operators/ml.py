"""Model inputs, MLlib models, evaluation and persistence.

Inputs, splits and metrics are deterministic DataFrame operators (seeded
hashes of key values rather than row order), so they give the same answer
under any partitioning; only the fitted models depend on MLlib's own
randomness, which is seeded.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import DEFAULT_AS_OF, as_of_literal
from martlens.functions.fingerprints import same_rows
from martlens.functions.ranking import ensure_checkpoint_dir, global_row_number, in_fixed_order, seeded_unit, top_k_per_group
from martlens.operators.cleaning import CLEAN_CUSTOMERS_SQL
from martlens.operators.factors import best_items
from martlens.operators.features import CUSTOMER_FEATURES_SQL, CUSTOMER_RULE_SEGMENTS_SQL, customer_features
from martlens.operators.sql_fragments import VALID_LINES

SEGMENT_FEATURES = ["age", "total_transactions", "total_spent", "avg_order_value", "recency_days", "unique_products"]
PURCHASE_FEATURES = [
    "age",
    "total_transactions",
    "avg_order_value",
    "recency_days",
    "unique_products",
    "customer_lifetime_days",
]


def interaction_ratings(lines: DataFrame) -> DataFrame:
    """Implicit rating per (customer, product) from line count and spend,
    each scaled by its global maximum: min(5, 2.5 f / F + 2.5 s / S)."""
    pairs = lines.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("line_value").alias("total_spent"),
        F.avg("line_value").alias("avg_amount"),
    )
    maxima = pairs.agg(F.max("frequency").alias("_F"), F.max("total_spent").alias("_S"))
    return pairs.crossJoin(F.broadcast(maxima)).select(
        "customer_id",
        "product_id",
        "frequency",
        "total_spent",
        "avg_amount",
        F.least(
            F.lit(5.0), 2.5 * F.col("frequency") / F.col("_F") + 2.5 * F.col("total_spent") / F.col("_S")
        ).cast("float").alias("rating"),
    )


def index_ids(ratings: DataFrame) -> DataFrame:
    """Dense 0-based indexes for customer and product ids, most rating rows
    first, ties by id; computed with a distributed global rank, so no label
    list is gathered on the driver."""
    out = None
    for kind, column in (("customer", "customer_id"), ("product", "product_id")):
        counts = ratings.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        ranked = global_row_number(counts, [F.col("rows").desc(), F.col("id").asc()], out_col="_pos").select(
            F.lit(kind).alias("kind"), "id", "rows", (F.col("_pos") - 1).cast("int").alias("index")
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def train_test_split(ratings: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` = 'test' or 'train' from a seeded hash of the key only."""
    return ratings.withColumn(
        "split",
        F.when(seeded_unit(seed, "customer_id", "product_id") < test_fraction, "test").otherwise("train"),
    )


def with_indexes(ratings: DataFrame, ids: DataFrame) -> DataFrame:
    """Attach customer_index and product_index from ``index_ids`` rows."""
    cust = ids.where(F.col("kind") == "customer").select(F.col("id").alias("customer_id"), F.col("index").alias("customer_index"))
    prod = ids.where(F.col("kind") == "product").select(F.col("id").alias("product_id"), F.col("index").alias("product_index"))
    return ratings.join(cust, "customer_id").join(prod, "product_id")


def als_train(train: DataFrame, rank: int = 50, max_iter: int = 20, reg_param: float = 0.1, seed: int = 42) -> ALSModel:
    """Explicit-feedback ALS on indexed training ratings; cold-start
    predictions are dropped.  Every iteration's factors go to the session's
    checkpoint folder, which frees the shuffle files of the one before."""
    ensure_checkpoint_dir(train.sparkSession)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        userCol="customer_index",
        itemCol="product_index",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=1,
    )
    return als.fit(train)


def als_recommend(model: ALSModel, ids: DataFrame, n: int = 10, customers: DataFrame | None = None) -> DataFrame:
    """Top-n products per training customer by predicted rating, mapped
    back to ids; ties by product id.  With ``customers`` only theirs are
    computed."""
    users = model.userFactors
    if customers is not None:
        wanted = customers.select(F.col("customer_id").alias("id")).distinct()
        asked = ids.where(F.col("kind") == "customer").join(wanted, "id", "left_semi")
        users = users.join(asked.select(F.col("index").alias("id")), "id", "left_semi")
    recs = best_items(users, model.itemFactors, n).withColumnsRenamed(
        {"user": "customer_index", "item": "product_index", "rating": "predicted_rating"}
    )
    cust = ids.where(F.col("kind") == "customer").select(F.col("index").alias("customer_index"), F.col("id").alias("customer_id"))
    prod = ids.where(F.col("kind") == "product").select(F.col("index").alias("product_index"), F.col("id").alias("product_id"))
    mapped = recs.join(cust, "customer_index").join(prod, "product_index")
    ranked = top_k_per_group(mapped, ["customer_id"], [F.col("predicted_rating").desc(), F.col("product_id").asc()], n)
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", F.col("predicted_rating").cast("float"))


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: scored_rows and root mean squared error (null when none)."""
    scored = predictions.where(F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction)))
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"),
    )


def mean_rating_baseline(split_ratings: DataFrame) -> DataFrame:
    """Test rows scored by the mean rating of the customer's train rows;
    customers without train rows are dropped, like cold-start rows."""
    means = split_ratings.where(F.col("split") == "train").groupBy("customer_id").agg(F.avg("rating").alias("prediction"))
    return split_ratings.where(F.col("split") == "test").join(means, "customer_id")


def segment_inputs(features: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """The six K-Means features per cleaned customer, nulls as 0."""
    joined = features.join(customers_clean.select("customer_id", "age"), "customer_id", "left")
    return joined.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES])


def kmeans_fit(inputs: DataFrame, k: int = 5, seed: int = 42) -> PipelineModel:
    """Unscaled K-Means (squared Euclidean) on the six segment features."""
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]).fit(
        in_fixed_order(inputs, "customer_id")
    )


def kmeans_segments(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    return model.transform(inputs).select("customer_id", F.col("cluster").cast("int").alias("cluster"))


def purchase_inputs(features: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """The six purchase features per cleaned customer, nulls as 0."""
    joined = features.join(customers_clean.select("customer_id", "age"), "customer_id", "left")
    types = {"age": "int", "total_transactions": "bigint", "avg_order_value": "double", "recency_days": "int"}
    types |= {"unique_products": "bigint", "customer_lifetime_days": "int"}
    return joined.select("customer_id", *(F.coalesce(F.col(c), F.lit(0)).cast(types[c]).alias(c) for c in PURCHASE_FEATURES))


def purchase_training_set(
    customers_clean: DataFrame, lines: DataFrame, as_of: _dt.datetime | None = None, horizon_days: int = 30
) -> DataFrame:
    """Features from lines before the cutoff (as_of - horizon), recency to the
    cutoff date; ``will_purchase`` = a valid line in [cutoff, as_of)."""
    as_of = as_of or DEFAULT_AS_OF
    cutoff = as_of - _dt.timedelta(days=horizon_days)
    cut, end = as_of_literal(cutoff), as_of_literal(as_of)
    before = lines.where(F.col("timestamp") < cut)
    feats = customer_features(customers_clean, before, as_of=cutoff)
    future = lines.where((F.col("timestamp") >= cut) & (F.col("timestamp") < end)).select("customer_id").distinct()
    bought = F.coalesce("will_purchase", F.lit(0)).cast("int").alias("will_purchase")
    labelled = purchase_inputs(feats, customers_clean).join(future.withColumn("will_purchase", F.lit(1)), "customer_id", "left")
    return labelled.select("customer_id", *PURCHASE_FEATURES, bought)


def customer_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` per customer from a seeded hash of customer_id."""
    return df.withColumn("split", F.when(seeded_unit(seed, "customer_id") < test_fraction, "test").otherwise("train"))


def purchase_forest_fit(train: DataFrame, trees: int = 100, seed: int = 42) -> PipelineModel:
    assembler = VectorAssembler(inputCols=PURCHASE_FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        numTrees=trees, seed=seed, labelCol="will_purchase", featuresCol="features", predictionCol="prediction"
    )
    labelled = train.withColumn("will_purchase", F.col("will_purchase").cast("double"))
    return Pipeline(stages=[assembler, forest]).fit(in_fixed_order(labelled, "customer_id"))


def purchase_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("will_purchase", F.col("will_purchase").cast("double")))
    return scored.select(
        "customer_id",
        F.col("will_purchase").cast("int").alias("will_purchase"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def purchase_chances(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Probability and prediction for customers whose purchases are not known yet."""
    return model.transform(inputs).select(
        "customer_id", vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction")
    )


def accuracy(predictions: DataFrame, label: str = "will_purchase", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct and accuracy."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("rows")))


def recent_buyer_baseline(training_set: DataFrame) -> DataFrame:
    """Stand-in purchase predictor: bought within 30 days before the cutoff."""
    return training_set.withColumn(
        "prediction", ((F.col("total_transactions") > 0) & (F.col("recency_days") <= 30)).cast("int")
    )


def silhouette(points: DataFrame, features: list[str], cluster: str) -> DataFrame:
    """Exact mean silhouette with squared Euclidean distance.

    The mean squared distance from x to a cluster C is
    |x|^2 - 2 x.S_C / N_C + Q_C / N_C, with S_C the vector sum and Q_C the sum
    of squared norms of C; so one aggregate per cluster (a table as small as
    the number of clusters) replaces all point pairs.  Features are centred
    first to limit cancellation.
    """
    means = points.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)])
    centred = points.crossJoin(F.broadcast(means)).select(
        F.col(cluster).alias("_c"),
        F.array(*[(F.col(c).cast("double") - F.col(f"_m{i}")) for i, c in enumerate(features)]).alias("_x"),
    )
    dims = len(features)
    stats = centred.groupBy("_c").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("_x")[i]).alias(f"s{i}") for i in range(dims)],
        F.sum(F.aggregate("_x", F.lit(0.0), lambda acc, v: acc + v * v)).alias("q"),
    )
    table = stats.agg(
        F.collect_list(F.struct(F.col("_c").alias("c"), "n", F.array(*[F.col(f"s{i}") for i in range(dims)]).alias("s"), "q")).alias("_stats")
    )

    def mean_dist(x, st):
        norm2 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)
        dot = F.aggregate(F.zip_with(x, st["s"], lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return st["n"] * norm2 - 2 * dot + st["q"]

    per_point = centred.crossJoin(F.broadcast(table)).select(
        "_c",
        F.transform(
            "_stats", lambda st: F.struct(st["c"].alias("c"), st["n"].alias("n"), mean_dist(F.col("_x"), st).alias("total"))
        ).alias("_d"),
    )
    own = F.filter("_d", lambda d: d["c"] == F.col("_c"))[0]
    others = F.transform(F.filter("_d", lambda d: d["c"] != F.col("_c")), lambda d: d["total"] / d["n"])
    a = F.greatest(own["total"], F.lit(0.0)) / (own["n"] - 1)
    b = F.greatest(F.array_min(others), F.lit(0.0))
    s = (
        F.when(own["n"] <= 1, F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    scored = per_point.select(s.alias("s"), F.size("_d").alias("_k"))
    return scored.agg(
        F.count(F.lit(1)).alias("points"),
        F.when(F.max("_k") >= 2, F.avg("s")).alias("silhouette"),
    )


@dataclass
class ArtefactCheck:
    name: str
    reload_matches: bool


def save_and_verify(
    base_path: str,
    als_model: ALSModel,
    kmeans_model: PipelineModel,
    kmeans_probe: DataFrame,
    forest_model: PipelineModel,
    forest_probe: DataFrame,
    ids: DataFrame,
) -> list[ArtefactCheck]:
    """Write every model and both id mappings under ``base_path/name``,
    replacing earlier ones, reload each and compare predictions (or rows).
    A factorisation's predictions are inner products of its factors, so equal
    factors of all customers and products predict the same for every pair.
    Save errors propagate to the caller."""
    base = base_path.rstrip("/")
    checks: list[ArtefactCheck] = []

    als_model.write().overwrite().save(f"{base}/als")
    als_back = ALSModel.load(f"{base}/als")
    factors = ((als_model.userFactors, als_back.userFactors), (als_model.itemFactors, als_back.itemFactors))
    checks.append(ArtefactCheck("als", als_model.rank == als_back.rank and all(same_rows(a, b) for a, b in factors)))

    kmeans_model.write().overwrite().save(f"{base}/kmeans")
    km_back = PipelineModel.load(f"{base}/kmeans")
    checks.append(
        ArtefactCheck("kmeans", same_rows(kmeans_segments(kmeans_model, kmeans_probe), kmeans_segments(km_back, kmeans_probe)))
    )

    forest_model.write().overwrite().save(f"{base}/purchase_forest")
    rf_back = PipelineModel.load(f"{base}/purchase_forest")
    checks.append(
        ArtefactCheck(
            "purchase_forest",
            same_rows(purchase_predictions(forest_model, forest_probe), purchase_predictions(rf_back, forest_probe)),
        )
    )

    spark = ids.sparkSession
    for kind in ("customer", "product"):
        rows = ids.where(F.col("kind") == kind)
        rows.write.mode("overwrite").parquet(f"{base}/{kind}_index")
        back = spark.read.parquet(f"{base}/{kind}_index")
        checks.append(ArtefactCheck(f"{kind}_index", same_rows(rows, back)))
    return checks


# Reference SQL (DuckDB) for the deterministic model inputs and metrics.
INTERACTION_RATINGS_SQL = f"""WITH {VALID_LINES},
p AS (SELECT customer_id, product_id, count(*) AS frequency, sum(line_value) AS total_spent,
             avg(line_value) AS avg_amount FROM valid GROUP BY 1, 2),
m AS (SELECT max(frequency) AS f, max(total_spent) AS s FROM p)
SELECT customer_id, product_id, frequency, total_spent, avg_amount,
       CAST(least(5.0, 2.5 * frequency / f + 2.5 * total_spent / s) AS FLOAT) AS rating FROM p, m"""

INDEX_IDS_SQL = f"""WITH r AS ({INTERACTION_RATINGS_SQL}),
c AS (SELECT 'customer' AS kind, customer_id AS id, count(*) AS rows FROM r GROUP BY 2),
p AS (SELECT 'product' AS kind, product_id AS id, count(*) AS rows FROM r GROUP BY 2),
u AS (SELECT * FROM c UNION ALL SELECT * FROM p)
SELECT kind, id, rows, CAST(row_number() OVER (PARTITION BY kind ORDER BY rows DESC, id) - 1 AS INT) AS index FROM u"""

PURCHASE_TRAINING_SET_SQL = f"""WITH {VALID_LINES}, cc AS ({CLEAN_CUSTOMERS_SQL}),
b AS (SELECT * FROM valid WHERE timestamp < TIMESTAMP '2026-06-01'),
agg AS (SELECT customer_id, count(*) AS n, sum(line_value) AS spent, count(DISTINCT product_id) AS up,
               min(CAST(timestamp AS DATE)) AS f, max(CAST(timestamp AS DATE)) AS l FROM b GROUP BY 1),
fut AS (SELECT DISTINCT customer_id FROM valid WHERE timestamp >= TIMESTAMP '2026-06-01' AND timestamp < TIMESTAMP '2026-07-01')
SELECT cc.customer_id, CAST(coalesce(cc.age, 0) AS INT) AS age, coalesce(n, 0) AS total_transactions,
       CASE WHEN coalesce(n, 0) > 0 THEN spent / n ELSE 0.0 END AS avg_order_value,
       CAST(coalesce(date_diff('day', l, DATE '2026-06-01'), 0) AS INT) AS recency_days,
       coalesce(up, 0) AS unique_products, CAST(coalesce(date_diff('day', f, l), 0) AS INT) AS customer_lifetime_days,
       CASE WHEN fut.customer_id IS NOT NULL THEN 1 ELSE 0 END AS will_purchase
FROM cc LEFT JOIN agg USING (customer_id) LEFT JOIN fut USING (customer_id)"""

EVAL_ACCURACY_SQL = f"""WITH t AS ({PURCHASE_TRAINING_SET_SQL})
SELECT count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN total_transactions > 0 AND recency_days <= 30 THEN 1 ELSE 0 END) = will_purchase) AS correct,
       count(*) FILTER (WHERE (CASE WHEN total_transactions > 0 AND recency_days <= 30 THEN 1 ELSE 0 END) = will_purchase) / count(*) AS accuracy
FROM t"""

EVAL_SILHOUETTE_SQL = f"""WITH s AS ({CUSTOMER_RULE_SEGMENTS_SQL}),
f AS ({CUSTOMER_FEATURES_SQL}),
cc AS ({CLEAN_CUSTOMERS_SQL}),
p AS (SELECT f.customer_id, s.customer_segment AS c, coalesce(cc.age, 0)::DOUBLE AS a1, f.total_transactions::DOUBLE AS a2,
             f.total_spent::DOUBLE AS a3, f.avg_order_value AS a4, coalesce(f.recency_days, 0)::DOUBLE AS a5,
             f.unique_products::DOUBLE AS a6
      FROM f JOIN s USING (customer_id) LEFT JOIN cc USING (customer_id) WHERE f.total_transactions > 0),
d AS (SELECT x.customer_id, x.c AS xc, y.c AS yc,
             sum((x.a1-y.a1)^2 + (x.a2-y.a2)^2 + (x.a3-y.a3)^2 + (x.a4-y.a4)^2 + (x.a5-y.a5)^2 + (x.a6-y.a6)^2) AS tot,
             count(*) AS n
      FROM p x JOIN p y ON x.customer_id <> y.customer_id GROUP BY 1, 2, 3),
sz AS (SELECT c, count(*) AS n FROM p GROUP BY c),
ab AS (SELECT p.customer_id,
              (SELECT tot / n FROM d WHERE d.customer_id = p.customer_id AND d.xc = d.yc) AS a,
              (SELECT min(tot / n) FROM d WHERE d.customer_id = p.customer_id AND d.xc <> d.yc) AS b,
              sz.n AS own FROM p JOIN sz USING (c))
SELECT count(*) AS points,
       CASE WHEN (SELECT count(*) FROM sz) >= 2 THEN avg(CASE WHEN own <= 1 OR (coalesce(a, 0) = 0 AND b = 0) THEN 0.0
            ELSE (b - a) / greatest(a, b) END) END AS silhouette FROM ab"""
