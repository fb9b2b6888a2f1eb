"""DataFrame -> DataFrame operators of the summarize, train and infer jobs."""
