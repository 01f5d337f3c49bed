"""Clustering of feature vectors, with cluster quality metrics and descriptive statistics.

*Vectors* are rows with a fixed-length ``features`` array of finite values, and usually a unique
``track_id``. *Members* are vectors with a ``cluster_id``. Both stay distributed; only per-cluster
state is collected to the driver.
"""
