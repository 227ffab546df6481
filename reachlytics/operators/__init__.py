"""DataFrame -> DataFrame transformations over the contact log and the daily offer tables."""
