"""Analytics and operations reports. `plays` has a `day` column; `songs` and `users` are the cleaned dimensions."""
