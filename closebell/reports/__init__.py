"""Performance reports in a single currency: returns, move z-scores, moving averages and volatility."""
