"""DataFrame -> DataFrame steps of the batch and streaming jobs."""
