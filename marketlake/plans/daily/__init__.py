"""Daily jobs that maintain the dimension, price history and market history of each listing kind."""
