"""Exact ranks, quantiles and joins that keep tasks small regardless of data skew."""
