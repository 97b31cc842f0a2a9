"""Runnable jobs: each takes a session and the folder of raw exports and returns a DataFrame.

Jobs build their inputs lazily from the exports, so Catalyst plans each one as
a whole (filters reach the scans, unused columns are pruned). The ``build_*``
jobs, ``refresh_all_marts``, ``run_delivery_diagnosis``, ``quality_report`` and
``ingest_raw_sources`` also publish tables through
:class:`parcelscope.sources.TableStore`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.plans import analysis, causes, cities, comments, distributions, geography, incremental, marts, models, promises, quality, reports, scores
from parcelscope.operators.geo import city_centroids as _city_centroids
from parcelscope.operators.geo import state_centroids as _state_centroids
from parcelscope.plans.marts import row_counts
from parcelscope.sources import Sources, TableStore, ingest, publish_concurrently
from parcelscope.streaming import anomalies, counters, fact

# The mart builds and ingestion live beside their plans; they are listed here with the other jobs.
build_geo_zip = marts.build_geo_zip
build_order_items_geo = marts.build_order_items_geo
build_fact_order = marts.build_fact_order
build_customer_rfm = marts.build_customer_rfm
build_review_score_mart = marts.build_review_score_mart
build_monthly_mart = marts.build_monthly_mart
build_state_mart = marts.build_state_mart
build_seller_dim = marts.build_seller_dim
refresh_all_marts = marts.refresh_all_marts
ingest_raw_sources = ingest.ingest_raw_sources
build_city_dim = cities.build_city_dim
late_delivery_scores = scores.publish_late_delivery_scores
low_review_scores = scores.publish_low_review_scores


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.analysis_lines(Sources(spark, source_dir))


def _view(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.order_view(_lines(spark, source_dir))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.fact_order(Sources(spark, source_dir))


# --- analysis tables -------------------------------------------------------------------


def build_analysis_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``analysis_lines``: the cleaned item-grain table of delivered orders."""
    return TableStore(spark).publish("analysis_lines", _lines(spark, source_dir))


def build_order_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``order_view``: one row per analysed order."""
    return TableStore(spark).publish("order_view", _view(spark, source_dir))


def duration_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay, deliver, transit and preprocessing days over joined item rows before any filter."""
    return analysis.duration_means(analysis.joined_lines(Sources(spark, source_dir)))


def stages_by_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-weighted mean deliver, preprocessing and transit days per mean review score."""
    return analysis.stages_by_review(_lines(spark, source_dir))


def review_by_delivery_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and mean review in each delivery-time bin; all six bins."""
    return analysis.review_by_delivery_bin(_view(spark, source_dir))


def late_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysed orders, late orders and the late percentage."""
    return analysis.late_share(_view(spark, source_dir))


def late_vs_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, mean review and mean delivery days for late and on-time orders."""
    return analysis.late_vs_on_time(_view(spark, source_dir))


def worst_review_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten buyer states with the lowest mean review."""
    return analysis.worst_review_states(_view(spark, source_dir))


# --- geography -------------------------------------------------------------------------


def place_transit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows and mean transit per role, level, cohort and place, with map centroids."""
    s = Sources(spark, source_dir)
    return geography.place_transit_summary(analysis.analysis_lines(s), s.geolocation)


def map_layer_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marker sizes and colour ranges for the transit map layers."""
    return geography.map_layer_scale(place_transit_summary(spark, source_dir))


def state_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean geolocation point per state text."""
    return _state_centroids(Sources(spark, source_dir).geolocation)


def city_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean geolocation point per city text (name alone)."""
    return _city_centroids(Sources(spark, source_dir).geolocation)


def hub_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer states ranked by distinct slow orders, with mean transit, distance and centroid."""
    s = Sources(spark, source_dir)
    return geography.hub_candidates(analysis.analysis_lines(s), s.geolocation)


def states_by_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer states ranked by mean transit, fastest first."""
    return geography.states_by_transit(_lines(spark, source_dir))


def states_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer states ranked by mean seller distance, farthest first."""
    return geography.states_by_distance(_lines(spark, source_dir))


def extreme_transit_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fastest 10, fastest 6 and slowest 6 buyer states with centroids, for map labels."""
    s = Sources(spark, source_dir)
    return geography.extreme_transit_states(analysis.analysis_lines(s), s.geolocation)


def remote_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight buyer states farthest from their sellers, with centroids."""
    s = Sources(spark, source_dir)
    return geography.remote_states(analysis.analysis_lines(s), s.geolocation)


def distance_share_over_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rows at least 100 km apart (all) and 300 km apart (slow)."""
    return geography.distance_share_over_threshold(_lines(spark, source_dir))


def transit_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean transit in thirteen 250 km distance bands."""
    return geography.transit_by_distance_band(_lines(spark, source_dir))


def modal_distance_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fullest 100 km distance bin per cohort."""
    return geography.modal_distance_bin(_lines(spark, source_dir))


def distance_tier_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slow rows' mean transit against each distance tier's mean."""
    return geography.distance_tier_anomaly(_lines(spark, source_dir))


# --- distributions ---------------------------------------------------------------------


def describe_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each measure of the lines."""
    return distributions.describe_durations(_lines(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, type and non-null count per column, for all rows and slow rows."""
    return distributions.column_profile(_lines(spark, source_dir))


def median_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median distance per cohort, rounded to whole km."""
    return distributions.median_distance(_lines(spark, source_dir))


def distance_box(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of distance for all rows and slow rows."""
    return distributions.distance_box(_lines(spark, source_dir))


def transit_box_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of transit per buyer state."""
    return distributions.transit_box_by_state(_lines(spark, source_dir))


def review_box_by_delivery_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of review score per delivery-time bin."""
    return distributions.review_box_by_delivery_bin(_view(spark, source_dir))


def distance_bin_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Right-closed 100 km distance bin counts per cohort, empty bins kept."""
    return distributions.distance_bin_counts(_lines(spark, source_dir))


def distance_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left-closed distance histograms: 100 km bins (all), 300 km bins (slow)."""
    return distributions.distance_histogram(_lines(spark, source_dir))


def distance_histogram_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer state, distance counts in the slow cohort's 300 km bins."""
    return distributions.distance_histogram_by_state(_lines(spark, source_dir))


def duration_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel densities of delay, deliver, transit and transit by lateness."""
    s = Sources(spark, source_dir)
    return distributions.duration_density(
        analysis.joined_lines(s), analysis.order_view(analysis.analysis_lines(s))
    )


def distance_histogram_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density of distance scaled to counts per histogram bin."""
    return distributions.distance_histogram_density(_lines(spark, source_dir))


def distance_transit_pearson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of distance and transit."""
    return distributions.distance_transit_pearson(_lines(spark, source_dir))


def distance_transit_spearman(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spearman rank correlation of distance and transit."""
    return distributions.distance_transit_spearman(_lines(spark, source_dir))


def distribution_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two main peaks of the slow cohort's distance histogram."""
    return distributions.distribution_peaks(distributions.distance_histogram(_lines(spark, source_dir)))


def approx_delivery_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch median and 90th percentile of delivery days per buyer state."""
    return distributions.approx_delivery_quantiles_by_state(_lines(spark, source_dir))


def approx_distance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch distance percentiles for all rows and slow rows."""
    return distributions.approx_distance_quantiles(_lines(spark, source_dir))


# --- quality checks --------------------------------------------------------------------


def check_fact_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows against distinct order ids."""
    return quality.check_fact_primary_key(_fact(spark, source_dir))


def check_multi_item_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten smallest order ids with several item rows."""
    return quality.check_multi_item_orders(Sources(spark, source_dir).items)


def check_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose buyer id matches no buyer record."""
    s = Sources(spark, source_dir)
    return quality.check_orphan_orders(s.orders, s.customers)


def check_state_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of per-state buyers against distinct fact buyers, and the gap."""
    s = Sources(spark, source_dir)
    items_geo = marts.order_items_geo(s)
    fact = marts.fact_order(s, items_geo)
    return quality.check_state_reconciliation(marts.state_mart(fact, items_geo), fact)


def check_fact_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact orders with transit <= 0, a null purchase time or a null approval."""
    return quality.check_fact_outliers(_fact(spark, source_dir))


def repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of scored customers who bought more than once."""
    return quality.repeat_rate(marts.customer_rfm(_fact(spark, source_dir)))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the marts, run every check on the published tables and publish the results.

    The ``quality_checks`` table holds each figure with its pass/fail and the run time.
    """
    s = Sources(spark, source_dir)
    store = TableStore(spark)
    tables = marts.refresh_marts(s, store)
    report = quality.quality_report(
        tables["fact_order"],
        s.items,
        s.orders,
        s.customers,
        tables["agg_state"],
        tables["dim_customer_rfm"],
    )
    stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    stamped = report.withColumn("run_time", F.lit(stamp).cast("timestamp_ntz"))
    return store.publish("quality_checks", stamped).select("metric", "value", "passed")


# --- reports ---------------------------------------------------------------------------


def cancel_loss_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review score's share of all cancelled order value."""
    return reports.cancel_loss_share(marts.review_score_mart(_fact(spark, source_dir)))


def cancel_rate_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation rate and delivery time per score as multiples of five-star figures."""
    return reports.cancel_rate_ratio(_fact(spark, source_dir))


def stage_gap_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-star/five-star delivery gap split into preprocessing and transit."""
    return reports.stage_gap_decomposition(_fact(spark, source_dir))


def rfm_segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean review, mean delivery and repeat share per R, F and M score."""
    return reports.rfm_segment_profile(marts.customer_rfm(_fact(spark, source_dir)))


def repurchase_by_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat and single-purchase rates on delivered orders and on all orders."""
    return reports.repurchase_by_basis(_fact(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month delivery and review changes, and the slowest month."""
    return reports.monthly_trend(marts.monthly_mart(_fact(spark, source_dir)))


def multi_state_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People seen in more than one buyer state."""
    return reports.multi_state_customers(_fact(spark, source_dir))


def high_risk_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders promised more than 30 days after purchase."""
    return reports.high_risk_orders(Sources(spark, source_dir).orders)


def window_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, deliveries and reviews in each month of the window."""
    return reports.window_completeness(_fact(spark, source_dir))


def payment_totals_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments rolled up to one row per order."""
    return reports.payment_totals_by_order(Sources(spark, source_dir).payments)


def payment_value_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from items plus freight."""
    s = Sources(spark, source_dir)
    return reports.payment_value_mismatch(s.payments, s.items)


def category_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, value, payments, late rate and review per main category."""
    s = Sources(spark, source_dir)
    return reports.category_breakdown(analysis.order_view(analysis.analysis_lines(s)), s.payments)


def region_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, value, payments, late rate and review per buyer state."""
    s = Sources(spark, source_dir)
    return reports.region_breakdown(analysis.order_view(analysis.analysis_lines(s)), s.payments)


def approx_distinct_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per state (HyperLogLog++, 1% target relative error)."""
    fact = _fact(spark, source_dir)
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", 0.01).cast("double").alias("approx_customers"))
    )


def approx_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency and monetary scores from sampled cut points, for very large customer bases."""
    return marts.approx_rfm_scores(_fact(spark, source_dir))


# --- the whole delivery diagnosis ------------------------------------------------------

DIAGNOSIS_OUTPUTS = (
    "duration_means",
    "stages_by_review",
    "review_by_delivery_bin",
    "late_share",
    "late_vs_on_time",
    "place_transit_summary",
    "hub_candidates",
    "distance_histogram",
    "distance_transit_pearson",
    "distance_transit_spearman",
)


def run_delivery_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lines and order view once, publish them and every diagnosis table.

    Each result reads the published lines or view, so the expensive joins run
    once, and the results are written as concurrent jobs; every output is a new
    complete version, so a rerun replaces all of them.
    Returns ``output_name, row_count``.
    """
    s = Sources(spark, source_dir)
    store = TableStore(spark)
    lines = store.publish("analysis_lines", analysis.analysis_lines(s))
    view = store.publish("order_view", analysis.order_view(lines))
    builds = {
        "duration_means": lambda: analysis.duration_means(analysis.joined_lines(s)),
        "stages_by_review": lambda: analysis.stages_by_review(lines),
        "review_by_delivery_bin": lambda: analysis.review_by_delivery_bin(view),
        "late_share": lambda: analysis.late_share(view),
        "late_vs_on_time": lambda: analysis.late_vs_on_time(view),
        "place_transit_summary": lambda: geography.place_transit_summary(lines, s.geolocation),
        "hub_candidates": lambda: geography.hub_candidates(lines, s.geolocation),
        "distance_histogram": lambda: distributions.distance_histogram(lines),
        "distance_transit_pearson": lambda: distributions.distance_transit_pearson(lines),
        "distance_transit_spearman": lambda: distributions.distance_transit_spearman(lines),
    }
    # The results read only the published lines and view, so they are written as concurrent jobs.
    results = publish_concurrently(store, builds)
    published = {"analysis_lines": lines, "order_view": view}
    published.update({name: results[name] for name in DIAGNOSIS_OUTPUTS})
    return row_counts(published, "output_name")


def review_score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do badly reviewed orders take longer and get cancelled more? The review-score mart, unpublished."""
    return marts.review_score_mart(_fact(spark, source_dir))


# --- models and streaming --------------------------------------------------------------


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic model of late arrival on purchase-time features; train and later-test metrics."""
    return models.late_delivery_model(Sources(spark, source_dir))


def low_review_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic model of 1-2 star reviews on delivery stages; train and later-test metrics."""
    return models.low_review_model(Sources(spark, source_dir))


def hub_location_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """k hub locations near slow-delivery buyers (k-means on the sphere)."""
    return models.hub_location_clusters(_lines(spark, source_dir))


def incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace only the fact months whose orders, items or reviews changed."""
    return incremental.incremental_fact_refresh(spark, source_dir)


def streaming_fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the order fact current from order, item and review streams."""
    return fact.streaming_fact_order(spark, source_dir)


def streaming_monthly_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running order, delivery and cancellation counts per purchase month."""
    return counters.streaming_monthly_order_counts(spark, source_dir)


def streaming_late_delivery_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per order arriving after its promised date, from the order stream."""
    return counters.streaming_late_delivery_alerts(spark, source_dir)


def delay_anomaly_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks with unusual mid-distance transit in the order stream."""
    return anomalies.delay_anomaly_detection(spark, source_dir)


def seller_handling_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, handling and transit days, late share and review."""
    return analysis.seller_handling_performance(_lines(spark, source_dir))


def state_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller-state to buyer-state lanes with distance, transit and slow share."""
    return geography.state_lanes(_lines(spark, source_dir))


# --- causes, promises and buyers -------------------------------------------------------


def review_score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much delivery stages, lateness, distance and order value each move the review score."""
    return causes.review_score_drivers(_lines(spark, source_dir))


def mid_distance_delay_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers, categories, lanes and hand-over days with more slow rows at mid distance than chance allows."""
    lines = analysis.analysis_lines(Sources(spark, source_dir), extra=("order_delivered_carrier_date",))
    return causes.mid_distance_delay_causes(lines)


def seller_hub_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's share of item rows and of slow deliveries."""
    return causes.seller_hub_share(_lines(spark, source_dir))


def lane_delivery_promises(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and lane, the promise that nine in ten earlier orders would have met."""
    return promises.lane_delivery_promises(_fact(spark, source_dir), Sources(spark, source_dir).orders)


def repurchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning buyers by month of their first order and whether it came late."""
    return reports.repurchase_cohorts(_fact(spark, source_dir))


def low_review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that set comments of one and two stars apart from the rest."""
    return comments.low_review_terms(Sources(spark, source_dir).reviews)


def review_text_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share and length of review comments per score and delivery-time bin."""
    return comments.review_text_signals(Sources(spark, source_dir).reviews, _view(spark, source_dir))


def distance_density_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density curve over each buyer state's distance histogram."""
    return distributions.distance_density_by_state(_lines(spark, source_dir))


def map_place_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hover text for every place on the transit maps."""
    s = Sources(spark, source_dir)
    return geography.map_place_labels(geography.place_transit_summary(analysis.analysis_lines(s), s.geolocation))


def streaming_late_handover_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per item handed to the carrier after its shipping deadline, from the order and item streams."""
    return counters.streaming_late_handover_alerts(spark, source_dir)
