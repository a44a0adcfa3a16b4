"""Writers for predictions, metrics, run summaries and canonical tables."""
