"""Models that impute values left missing by the forms or the loaders."""
