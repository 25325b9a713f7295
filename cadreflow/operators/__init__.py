"""DataFrame transformations that the batch and streaming jobs share."""
