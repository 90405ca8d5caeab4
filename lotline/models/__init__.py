"""Statistical and machine learning models of the listings: price bounds, effects, indices, estimates and segments."""
