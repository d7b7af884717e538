"""DataFrame-to-DataFrame analytics transformations, independent of where their inputs are stored."""
