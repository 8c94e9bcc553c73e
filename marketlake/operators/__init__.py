"""DataFrame -> DataFrame operators over prices, portfolios and statements."""
