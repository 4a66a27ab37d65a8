"""DataFrame operators: flattening game documents, keyed merges, published
views, player profiles, schedule selection, data-quality checks, analytics,
ratings and live-game timelines."""
