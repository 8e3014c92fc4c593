"""Market reports on prices, inventory and locations."""
