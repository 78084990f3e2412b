"""ML models for delivery times, review sentiment, categories, hubs, offers and forecasts."""
