"""Portfolio, factor, peer and classification models fitted to daily returns."""
