"""DataFrame operators: filters, hashtag counting and ranking, sentiment scoring, summaries."""
