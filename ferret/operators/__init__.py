"""DataFrame operators: indexing, search, re-ranking, evaluation, recommendation, graphs."""
