"""DataFrame-to-DataFrame operators: filters, aggregates, period joins, shares,
ranking, reshaping, quantiles, RFM scoring, features, clustering and tests."""
