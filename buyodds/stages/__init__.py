"""Feature operators and classifiers as ``pyspark.ml`` stages that can be fitted and saved as one pipeline model.

A feature stage uses every column of a supported type that is not in ``excludedCols``, and its model stores their names.
At transform time, missing columns are treated as null and columns not seen during fitting pass through unchanged.
"""
