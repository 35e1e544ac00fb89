"""Graph analysis of the co-star network. Actors are identified by name, and all cast members are included."""
