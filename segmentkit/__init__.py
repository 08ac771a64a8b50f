"""segmentkit: customer segmentation and segment-stability monitoring on Apache Spark.

The library turns retail invoice lines into Recency / Frequency / Monetary (RFM)
features, scores them by exact quintiles, clusters customers with k-means and a
Gaussian mixture, and watches whether the segments hold up between snapshots
(adjusted Rand index, centroid shift, silhouette drop and profile drift).

Every operator takes and returns Spark DataFrames; only model-sized results
(a handful of cluster centres, partition statistics) ever reach the Spark driver.
"""

__version__ = "0.1.0"
