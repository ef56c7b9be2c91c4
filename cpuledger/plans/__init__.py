"""Report plans: each builds one lazy DataFrame from the input tables."""
