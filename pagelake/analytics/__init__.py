"""Reports on the stored catalogue: curricula, professors, prerequisites and search."""
