"""End-to-end jobs on credit data, composed from the operators and estimators."""
