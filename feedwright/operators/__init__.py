"""DataFrame -> DataFrame operators: conform, quality, reconcile, summaries, survey scoring."""
