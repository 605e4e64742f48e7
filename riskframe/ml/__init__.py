"""``pyspark.ml`` estimators for imputation, encoding, class rebalancing and classification.

They can be used in a ``Pipeline`` like Spark's built-in stages, and their models are saved and
loaded the same way. Columns are replaced in place, and only null is treated as missing.
"""
