"""DataFrame-to-DataFrame operators of the insurance feed."""
