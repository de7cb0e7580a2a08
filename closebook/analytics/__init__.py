"""Analytics on warehouse data: price series, listing history, liquidity and predictions."""
