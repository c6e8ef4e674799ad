"""Layer jobs, warehouse models, reports and the batch that runs them in order."""
