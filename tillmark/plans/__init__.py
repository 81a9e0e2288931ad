"""Query plan helpers that keep jobs balanced and restartable for any data distribution."""
