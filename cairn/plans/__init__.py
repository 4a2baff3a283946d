"""Analytics jobs over the fire-call, flight, sensor, account, candy, blog, text and camera tables."""
