"""DataFrame operators of the warehouse: reshape, classify, quality,
integrity checks, star schema, reports, series analytics and revisions."""
