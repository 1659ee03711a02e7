"""Station network geometry: spatial neighbour search without an all-pairs comparison."""
