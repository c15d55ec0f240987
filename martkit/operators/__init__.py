"""DataFrame-to-DataFrame operators: projections, filters, audits,
history reports, utilisation and clustering."""
