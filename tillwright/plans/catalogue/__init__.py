"""Product catalogue: prices, promotions, categories, tags and stock."""
