"""DataFrame-to-DataFrame operators and the ML stages that learn state."""
