"""Prevalence and trend analysis of coded person records on Spark."""
