"""DataFrame-to-DataFrame building blocks: cleaning, order splitting and marts,
sessionization, dimension history, churn modelling, ranking metrics, Shapley
attributions, drift, data quality and per-key running totals."""
