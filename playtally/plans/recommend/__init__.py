"""Rule-based recommendations, and a backtest to compare them."""
