"""DataFrame transformations that work on any table with the required column roles."""
