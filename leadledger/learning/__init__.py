"""Link and lead scoring models, fitted on counts aggregated in Spark."""
