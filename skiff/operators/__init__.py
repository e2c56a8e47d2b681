"""DataFrame-to-DataFrame operators: listings, ledgers, packing, images, metrics and training."""
