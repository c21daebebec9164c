"""galley: flight-catering demand, pricing and order reconciliation on Spark DataFrames.

Meal bookings per flight become validated demand, demand is rolled up and priced
against a product catalogue, and the resulting desired order lines are reconciled
with the orders an order service already holds, producing create or patch
documents.  Every step is a DataFrame transformation keyed by ``service_date`` so
that one plan covers any number of days.
"""

from galley.config import CateringConfig, DEFAULT_CONFIG

__all__ = ["CateringConfig", "DEFAULT_CONFIG"]
