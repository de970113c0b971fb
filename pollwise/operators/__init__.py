"""DataFrame -> DataFrame operators: cleaning, counts, keys, cells, estimators, draws, statistics."""
