"""DataFrame transformations that process all users at once and are independent of table storage locations."""
