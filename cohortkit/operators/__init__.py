"""DataFrame-to-DataFrame operators: cleaning, relational, summaries, clustering and more."""
