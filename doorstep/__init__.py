"""Delivery punctuality analytics and on-time prediction for a marketplace, on Apache Spark."""
