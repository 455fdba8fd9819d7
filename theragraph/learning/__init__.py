"""Machine learning jobs on the graph. Jobs with a temporal holdout log their metrics and store them in their output."""
