"""DataFrame -> DataFrame building blocks of the estimation and evaluation jobs."""
