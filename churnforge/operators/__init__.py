"""DataFrame-to-DataFrame operators of the feature store, its quality checks, monitors and models."""
