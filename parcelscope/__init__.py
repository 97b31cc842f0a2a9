"""Delivery-performance and customer-satisfaction analytics for a marketplace, on Spark.

The package turns raw marketplace exports (orders, items, buyers, sellers,
reviews, payments, products, category names and zip-prefix coordinates) into:

* an order-grain fact table and its marts (RFM scores, review-score and monthly
  summaries, per-state counts, a seller dimension), with quality checks;
* a cleaned item-grain analysis table and an order view, from which the delivery
  diagnosis is computed: stage durations, lateness, geography, distance
  distributions, correlations and logistics-hub candidates;
* streaming variants that keep the fact and a few counters current.

Every operation is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst plans it and the work runs distributed.
"""

__version__ = "0.1.0"
