"""Text renderings and writers for intermediate and final outputs."""
