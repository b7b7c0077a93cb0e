"""DataFrame -> DataFrame operators. Row-level ones work on batch and streaming frames."""
