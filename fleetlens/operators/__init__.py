"""DataFrame-to-DataFrame operators, one module per monitoring area."""
