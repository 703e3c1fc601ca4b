"""DataFrame-to-DataFrame operators of the rewards job. None of them writes."""
