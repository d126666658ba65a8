"""DataFrame -> DataFrame operators: enrichment and salted joins, terminal
reach, fraud rules, reports, quality checks, the batch calendar, metrics,
scoring-call records, the forest model, run history and synthetic tables."""
