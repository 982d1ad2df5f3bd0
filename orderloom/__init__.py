"""Load, validate and analyse a shop's orders, payments and reviews with Spark."""

from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, TABLES

__all__ = ["ORDERS", "PAYMENTS", "REVIEWS", "TABLES"]
