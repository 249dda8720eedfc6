"""Sales-dashboard jobs over the order-line export and its dimensions."""
