"""DataFrame-to-DataFrame operators of the trigram model pipeline."""
