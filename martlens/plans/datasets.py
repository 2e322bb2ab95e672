"""One function per analysis over a data set folder.

Each function takes ``(spark, data_dir)``, reads the raw tables stored as
``<data_dir>/<table>.parquet`` and returns the analysis as a lazy DataFrame.
They are the entry points a scheduler or notebook calls; the operators they
compose live in ``martlens.operators``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.ranking import ensure_checkpoint_dir

from martlens.operators import baskets as basket_ops
from martlens.operators import cleaning, cohorts, features, lifetime, lookup, ml, profile, recommend, reports, rfm, similarity, topk
from martlens.plans import jobs as batch_jobs
from martlens.plans import evaluation, model_training, scoring
from martlens.sources import uploads
from martlens.streaming import feed
from martlens.streaming import jobs as stream_jobs
from martlens.sources.tables import RetailTables, read_table


def _tables(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables.load(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_lines(_tables(spark, data_dir).transactions)


def _customers_clean(spark, data_dir) -> DataFrame:
    return cleaning.clean_customers(_tables(spark, data_dir).customers)


def _products_clean(spark, data_dir) -> DataFrame:
    return cleaning.clean_products(_tables(spark, data_dir).products)


# Cleaning ----------------------------------------------------------------

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers_clean(spark, data_dir)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _products_clean(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_tables(spark, data_dir).transactions)


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.transaction_rejects(_tables(spark, data_dir).transactions)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.calendar_features(_tables(spark, data_dir).transactions)


def name_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.name_handles(_customers_clean(spark, data_dir))


# Features ----------------------------------------------------------------

def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_features(_customers_clean(spark, data_dir), _lines(spark, data_dir))


def customer_rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_rule_segments(customer_features(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_features(_products_clean(spark, data_dir), _lines(spark, data_dir))


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.content_features(_products_clean(spark, data_dir), _lines(spark, data_dir))


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_behavior(_lines(spark, data_dir))


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.value_segments(customer_behavior(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_performance(_products_clean(spark, data_dir), _lines(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    products = _products_clean(spark, data_dir)
    lines = _lines(spark, data_dir)
    return features.category_performance(features.product_performance(products, lines), products, lines)


# RFM ---------------------------------------------------------------------

def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, data_dir), approximate=True)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm_scores(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = rfm_metrics(spark, data_dir)
    return rfm.rfm_segment_summary(metrics, rfm.rfm_segments(rfm.rfm_scores(metrics)))


# Reports -------------------------------------------------------------------

def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.sales_overview(t.customers, t.products, cleaning.valid_lines(t.transactions))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_sales(_lines(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales(_lines(spark, data_dir))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_sales(_lines(spark, data_dir))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_demographics(_customers_clean(spark, data_dir))


def registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.registration_trend(_customers_clean(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    ages = reports.equal_width_histogram(_customers_clean(spark, data_dir), "age", "age", 20)
    totals = reports.equal_width_histogram(rfm_scores(spark, data_dir), "RFM_Total", "rfm_total", 15)
    cats = reports.equal_width_histogram(
        reports.categories_per_buyer(_lines(spark, data_dir)), "categories", "categories_per_buyer", 20
    )
    return ages.unionByName(totals).unionByName(cats)


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_diversity(_lines(spark, data_dir))


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_kpis(_lines(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_kpis(_customers_clean(spark, data_dir), _lines(spark, data_dir))


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_kpis(_products_clean(spark, data_dir), _lines(spark, data_dir))


def operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operational_kpis(_lines(spark, data_dir))


def loyalty_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loyalty_kpis(_lines(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.dashboard_totals(t.customers, t.products, cleaning.valid_lines(t.transactions))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_kpis(_customers_clean(spark, data_dir), _products_clean(spark, data_dir), _lines(spark, data_dir))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.dataset_manifest(t.customers, t.products, t.transactions)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_revenue_quantiles(_lines(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_product_reach(_lines(spark, data_dir))


# Top-k and history -----------------------------------------------------------

def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_categories(_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_customers(_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_products(product_performance(spark, data_dir))


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.popular_products(_products_clean(spark, data_dir), _lines(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.trending_products(_products_clean(spark, data_dir), _lines(spark, data_dir))


def dashboard_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.dashboard_top_categories(_lines(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.customer_history(_lines(spark, data_dir))


# Lookups -------------------------------------------------------------------

def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return lookup.customer_profiles(cleaning.clean_customers(t.customers), t.transactions)


def product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return lookup.product_details(cleaning.clean_products(t.products), t.transactions)


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.search_products(
        _products_clean(spark, data_dir),
        pattern="pro|max",
        category="electronics",
        price_min=1_000_000,
        price_max=20_000_000,
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.distinct_categories(_products_clean(spark, data_dir))


# Baskets -------------------------------------------------------------------

def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.baskets(_lines(spark, data_dir))


def top_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.top_product_pairs(_products_clean(spark, data_dir), _lines(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.association_rules(_lines(spark, data_dir))


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.user_item_matrix(_lines(spark, data_dir))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.matrix_sparsity(user_item_matrix(spark, data_dir))


# Neighbours and recommendations ------------------------------------------------

def similar_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_by_price_band(_products_clean(spark, data_dir), 0.5, 2.0, 5)


def similar_in_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_by_price_band(_products_clean(spark, data_dir), 0.8, 1.2, 10)


def similar_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_by_cosine(content_features(spark, data_dir))


def similar_by_cosine_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_by_cosine_approx(content_features(spark, data_dir))


def recommend_favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_favorite_category(_products_clean(spark, data_dir), _lines(spark, data_dir))


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_cold_start(_customers_clean(spark, data_dir), _lines(spark, data_dir))


def light_app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.light_app_recommendations(
        _customers_clean(spark, data_dir), _products_clean(spark, data_dir), _lines(spark, data_dir)
    )


def recommend_category_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_category_sample(_products_clean(spark, data_dir), customer_history(spark, data_dir))


# Models --------------------------------------------------------------------

def interaction_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.interaction_ratings(_lines(spark, data_dir))


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.index_ids(interaction_ratings(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.train_test_split(interaction_ratings(spark, data_dir)).select("customer_id", "product_id", "split")


def fit_recommender(spark: SparkSession, data_dir: str) -> model_training.RecommenderFit:
    return model_training.fit_recommender(_lines(spark, data_dir))


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_recommender(spark, data_dir)
    test = fit.model.transform(fit.split.where(F.col("split") == "test"))
    metrics = ml.rmse(test)
    train_rows = fit.split.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("train_rows"))
    return train_rows.crossJoin(metrics).select(
        F.lit(fit.model.rank).alias("rank"),
        F.lit(20).alias("max_iter"),
        F.lit(0.1).alias("reg_param"),
        "train_rows",
        F.col("scored_rows").alias("test_rows_scored"),
        F.col("rmse").alias("test_rmse"),
    )


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_recommender(spark, data_dir)
    return ml.als_recommend(fit.model, fit.ids, 10)


def _segment_inputs(spark, data_dir) -> DataFrame:
    return ml.segment_inputs(customer_features(spark, data_dir), _customers_clean(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all customers; the model is kept for ``save_models``."""
    ensure_checkpoint_dir(spark)
    inputs = _segment_inputs(spark, data_dir).checkpoint()
    return ml.kmeans_segments(model_training.segment_model(inputs), inputs)


def purchase_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.purchase_training_set(_customers_clean(spark, data_dir), _lines(spark, data_dir))


def purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of the held-out customers; the forest is kept for ``save_models``."""
    ensure_checkpoint_dir(spark)
    rows = ml.customer_split(purchase_training_set(spark, data_dir)).checkpoint()
    model = model_training.purchase_model(rows.where(F.col("split") == "train"))
    return ml.purchase_predictions(model, rows.where(F.col("split") == "test"))


def eval_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.rmse(ml.mean_rating_baseline(ml.train_test_split(interaction_ratings(spark, data_dir))))


def eval_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = customer_features(spark, data_dir)
    segs = features.customer_rule_segments(feats).select("customer_id", "customer_segment")
    points = (
        ml.segment_inputs(feats.where(F.col("total_transactions") > 0), _customers_clean(spark, data_dir))
        .join(segs, "customer_id")
    )
    return ml.silhouette(points, ml.SEGMENT_FEATURES, "customer_segment")


def eval_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.accuracy(ml.recent_buyer_baseline(purchase_training_set(spark, data_dir)))


def save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/martlens-models-{uuid.uuid4().hex}"
    return model_training.save_models_under(spark, data_dir, base)


def score_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the models, then score every customer from what was saved."""
    models = _run_folder(spark, "models")
    model_training.save_models_under(spark, data_dir, models)
    return scoring.score_customers(spark, models, _customers_clean(spark, data_dir), _lines(spark, data_dir))


def recommender_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluate_recommenders(_products_clean(spark, data_dir), _lines(spark, data_dir))


def lifetime_value_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.lifetime_value(_customers_clean(spark, data_dir), _lines(spark, data_dir))


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_recommender(spark, data_dir)
    cf = ml.als_recommend(fit.model, fit.ids, 20)
    sims = similarity.similar_by_cosine(content_features(spark, data_dir))
    history = _lines(spark, data_dir).select("customer_id", "product_id")
    return recommend.recommend_hybrid(cf, sims, history)


# Uploads and profiles --------------------------------------------------------

def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploaded_files")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.file_inventory(_uploads(spark, data_dir))


def file_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.file_inventory_summary(file_inventory(spark, data_dir))


def scan_mixed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.scan_mixed_csv(_uploads(spark, data_dir))


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.scan_text(_uploads(spark, data_dir))


def scan_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.scan_json_document(_uploads(spark, data_dir))


def profile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _uploads(spark, data_dir)
    return profile.profile_normalize(uploads.scan_mixed_csv(files).unionByName(uploads.scan_text(files)))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(_tables(spark, data_dir).products)


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_describe(_tables(spark, data_dir).products)


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_preview(_tables(spark, data_dir).products, "product_id")


def profile_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_financial(_tables(spark, data_dir).transactions)


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_text(_tables(spark, data_dir).customers)


# Streams -------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/martlens-{name}-{uuid.uuid4().hex}"
    return f"{base}/sink", f"{base}/checkpoint"


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "dashboard")
    q = stream_jobs.start_dashboard_stream(stream_jobs.transaction_stream(spark, f"{data_dir}/transactions.parquet*"), sink, checkpoint)
    q.awaitTermination()
    return stream_jobs.dashboard_from_sink(spark, sink)


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "trending")
    q = stream_jobs.start_trending_stream(stream_jobs.transaction_stream(spark, f"{data_dir}/transactions.parquet*"), sink, checkpoint)
    q.awaitTermination()
    return stream_jobs.trending_from_sink(spark, sink, _products_clean(spark, data_dir))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines accepted from the feed; rejects are stored beside them."""
    out, checkpoint = _stream_folders(spark, "ingest")
    stream = stream_jobs.transaction_stream(spark, f"{data_dir}/transactions.parquet*")
    feed.start_ingest_stream(stream, out, checkpoint).awaitTermination()
    return spark.read.parquet(f"{out}/accepted").drop("epoch")


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_folders(spark, "recommendations")
    stream = stream_jobs.transaction_stream(spark, f"{data_dir}/transactions.parquet*")
    feed.start_recommendation_stream(stream, out, checkpoint).awaitTermination()
    return feed.latest_recommendations(spark, out)


# Jobs ----------------------------------------------------------------------

def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/martlens-{name}-{uuid.uuid4().hex}"


def etl_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.etl_batch_job(spark, _tables(spark, data_dir), _run_folder(spark, "etl"))


def analytics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.analytics_report_job(spark, _tables(spark, data_dir), _run_folder(spark, "report"))


def publish_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.publish_lookup_tables(spark, _tables(spark, data_dir), _run_folder(spark, "lookup"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.round_trip_job(spark, _tables(spark, data_dir), _run_folder(spark, "csv"), "CSV")


def json_lines_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.round_trip_job(spark, _tables(spark, data_dir), _run_folder(spark, "json"), "json")


def parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.round_trip_job(spark, _tables(spark, data_dir), _run_folder(spark, "parquet"), "Parquet")


def upload_profiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.upload_profiling_job(spark, _uploads(spark, data_dir), _run_folder(spark, "uploads"))


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_training.model_training_job(spark, data_dir, _run_folder(spark, "models"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_customers_clean(spark, data_dir), _lines(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.repeat_purchase_interval(_lines(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _customers_clean(spark, data_dir)
    lines = _lines(spark, data_dir)
    feats = features.customer_features(customers, lines)
    segs = features.customer_rule_segments(feats).select("customer_id", "customer_segment")
    metrics = rfm.rfm_metrics(lines)
    rfm_seg = rfm.rfm_segments(rfm.rfm_scores(metrics)).select("customer_id", F.col("segment").alias("rfm_segment"))
    value = features.customer_behavior(lines).select(
        "customer_id", features.value_band(F.col("total_spent")).alias("value_segment")
    )
    return features.customer_360(customers, feats, segs, rfm_seg, value)
