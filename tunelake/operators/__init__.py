"""DataFrame-to-DataFrame building blocks: star builders, ids, reports, quality, versioned tables."""
