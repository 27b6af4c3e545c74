"""Where data comes from and goes to: object sources, catalogue backends, table folders."""
