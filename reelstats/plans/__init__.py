"""Query functions over a data folder, grouped by theme: exploration
(log, catalog, features, statistics), modeling (clusters, splits, effects),
ingest (feeds, catalog merge, whole jobs), selection, approx and streams."""
