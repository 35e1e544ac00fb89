"""Models trained on the movie catalog: revenue, break-even, genre, market segments and comparable titles."""
