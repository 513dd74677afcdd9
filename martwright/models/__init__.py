"""Models trained on warehouse tables. All computation that scales with data volume runs in Spark."""
