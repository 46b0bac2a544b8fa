"""Data mining: market basket analysis and entity resolution."""
