"""Pure ``DataFrame -> DataFrame`` operators over the price and log tables."""
