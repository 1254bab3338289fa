"""One job per report: ``job(spark, folder)`` reads the store tables in ``folder``.

These are the entry points a scheduler calls.  Each builds the report's plan
with default parameters and returns the DataFrame; jobs whose purpose is to
store a table write it under a fresh run folder on the shared checkpoint
storage and return the stored rows.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import accounts, approx, baskets, models, catalog, customers, feed, quality, repair, sales, timeline
from cartwheel.plans import analytics_run as analytics_plan
from cartwheel.plans import export, generate, ingest, publish
from cartwheel.session import output_root
from cartwheel.sources import buckets
from cartwheel.sources.tables import Store
from cartwheel.streaming import jobs as streams
from cartwheel.streaming.line_sums import line_sums_stream


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_customers(Store(spark, folder))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_category_revenue(Store(spark, folder))


def segment_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return sales.segment_order_value(Store(spark, folder))


def category_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_yoy_growth(Store(spark, folder))


def top_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_order_details(Store(spark, folder))


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_spend_summary(Store(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.country_revenue(Store(spark, folder))


def cancellation_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cancellation_rate_by_country(Store(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_categories(Store(spark, folder))


def top_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_rated_products(Store(spark, folder))


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_return_rate(Store(spark, folder))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.return_rate_by_category(Store(spark, folder))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_sales_summary(Store(spark, folder))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_margin(Store(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_products_per_category(Store(spark, folder))


def price_drift_lines(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.price_drift_lines(Store(spark, folder))


def dormant_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.dormant_products(Store(spark, folder))


def category_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_rating_distribution(Store(spark, folder))


def rating_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.rating_trend_monthly(Store(spark, folder))


def cohort_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_repeat_rate(Store(spark, folder))


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention_matrix(Store(spark, folder))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_gaps(Store(spark, folder))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_360(Store(spark, folder))


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.inactive_customers(Store(spark, folder))


def signup_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    return customers.signup_to_first_order(Store(spark, folder))


def shared_email_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.shared_email_customers(Store(spark, folder))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_revenue(Store(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores(Store(spark, folder))


def customer_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_key_conflicts(Store(spark, folder))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return publish.clean_customers(Store(spark, folder), output_root(spark, "clean_customers"))


def verified_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return customers.verified_reviews(Store(spark, folder))


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.daily_revenue_running_total(Store(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.monthly_revenue_growth(Store(spark, folder))


def order_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.order_status_mix(Store(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.basket_size_distribution(Store(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.revenue_cube(Store(spark, folder))


def required_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_null_counts(Store(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(Store(spark, folder))


def rating_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rating_out_of_range(Store(spark, folder))


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fk_orphans(Store(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts(Store(spark, folder))


def null_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_counts(Store(spark, folder))


def total_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.total_drift(Store(spark, folder))


def mismatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mismatched_orders(Store(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.integrity_report(Store(spark, folder))


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return publish.order_quarantine(Store(spark, folder), output_root(spark, "order_quarantine"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return publish.clean_orders(Store(spark, folder), output_root(spark, "clean_orders"))


def fill_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return repair.fill_order_totals(Store(spark, folder))


def late_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_order_updates(Store(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.status_transitions(Store(spark, folder))


def fulfilment_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return feed.fulfilment_lead_time(Store(spark, folder))


def order_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return publish.order_status_upsert(Store(spark, folder), output_root(spark, "order_status_upsert"))


def repair_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return publish.repair_order_totals(Store(spark, folder), output_root(spark, "repair_order_totals"))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pairs(Store(spark, folder))


def product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_association_rules(Store(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(Store(spark, folder))


def copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.copurchase_components(Store(spark, folder))


def product_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pagerank(Store(spark, folder))


def approx_distinct_buyers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_buyers_monthly(Store(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_value_quantiles(Store(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(Store(spark, folder))


def order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.order_sample(Store(spark, folder))


def quarantine_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_ingest(Store(spark, folder), output_root(spark, "quarantine_ingest"))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return export.csv_round_trip(Store(spark, folder), output_root(spark, "csv_round_trip"))


def partitioned_order_store(spark: SparkSession, folder: str) -> DataFrame:
    return export.partitioned_order_store(Store(spark, folder), output_root(spark, "partitioned_order_store"))


def analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    return analytics_plan.analytics_run(Store(spark, folder), output_root(spark, "analytics_run"))


def _feed(folder: str, table: str) -> str:
    return streams.exact_glob(f"{folder.rstrip('/')}/{table}.parquet")


def _state(spark: SparkSession, job: str, folder: str) -> str:
    """Where a streaming job keeps its state for one source, so that its next run goes on from there."""
    return output_root(spark, f"{job}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}")


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_order_dedup(spark, _feed(folder, "shop_orders"), _state(spark, "stream_order_dedup", folder))


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return streams.streaming_daily_revenue(spark, _feed(folder, "shop_orders"), _state(spark, "streaming_daily_revenue", folder))


def status_change_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.status_change_counts_stream(spark, _feed(folder, "order_updates"),
                                               _state(spark, "status_change_counts_stream", folder))


def feed_lag_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.feed_lag_stream(spark, _feed(folder, "order_updates"), _state(spark, "feed_lag_stream", folder))


def incremental_order_sync(spark: SparkSession, folder: str) -> DataFrame:
    return streams.incremental_order_sync(spark, Store(spark, folder).orders, _feed(folder, "order_updates"),
                                          _state(spark, "incremental_order_sync", folder))


def total_drift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the line sums up to the lines that have arrived, and compare the stored totals with them."""
    sums = line_sums_stream(spark, _feed(folder, "order_items"), _state(spark, "line_sums", folder))
    return quality.total_drift(Store(spark, folder), sums=sums)


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return models.rating_prediction(Store(spark, folder), model_dest=output_root(spark, "rating_prediction"))


def review_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.review_sentiment_model(Store(spark, folder), model_dest=output_root(spark, "review_sentiment_model"))


def repeat_buyer_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.repeat_buyer_model(Store(spark, folder), model_dest=output_root(spark, "repeat_buyer_model"))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_clusters(Store(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(Store(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.category_demand_forecast(Store(spark, folder))


def generate_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Generate tables as large as the given ones (distinct keys per table) and report their integrity."""
    given = Store(spark, folder)
    sizes = {t: given.table(t).select(key).distinct().count()
             for t, key in (("customers", "customer_id"), ("products", "product_id"),
                            ("shop_orders", "order_id"), ("reviews", "review_id"))}
    tables = generate.generate_store_tables(spark, sizes)
    version = publish.publish(given, output_root(spark, "generate_store_tables"), tables)
    stored = Store.of(spark, **{t: spark.read.parquet(f"{version}/{t}") for t in tables})
    return quality.integrity_report(stored)


def cost_above_price(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cost_above_price(Store(spark, folder))


def invalid_quantity_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_quantity_lines(Store(spark, folder))


def shipping_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shipping_country_mismatch(Store(spark, folder))


def order_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.order_date_anomalies(Store(spark, folder))


def guest_checkout_share(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.guest_checkout_share(Store(spark, folder))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.price_change_history(Store(spark, folder))


def review_after_purchase_days(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.review_after_purchase_days(Store(spark, folder))


def sales_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    return publish.sales_fact_table(Store(spark, folder), output_root(spark, "sales_fact_table"))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return publish.order_status_history(Store(spark, folder), output_root(spark, "order_status_history"))


def merge_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return publish.merge_customer_accounts(Store(spark, folder), output_root(spark, "merge_customer_accounts"))


def order_bucket_store(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.bucket_counts(Store(spark, folder), output_root(spark, "order_bucket_store"))


def line_and_review_store(spark: SparkSession, folder: str) -> DataFrame:
    return export.line_and_review_store(Store(spark, folder), output_root(spark, "line_and_review_store"))


def pseudonymised_store(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonyms follow from the secret in ``CARTWHEEL_SECRET``; without one, each run draws its own and forgets it."""
    secret = os.environ.get("CARTWHEEL_SECRET") or secrets.token_hex(32)
    return publish.pseudonymised_store(Store(spark, folder), output_root(spark, "pseudonymised_store"), secret)


def catalog_group_sales(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_group_sales(Store(spark, folder))


def review_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.review_complaint_terms(Store(spark, folder))


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.month_end_close(Store(spark, folder))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return feed.daily_order_backlog(Store(spark, folder))


def delivery_time_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return feed.delivery_time_by_carrier(Store(spark, folder))


def expired_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    return publish.expired_customer_erasure(Store(spark, folder), output_root(spark, "expired_customer_erasure"))
