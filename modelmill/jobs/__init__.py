"""End-to-end workflows. Each takes an input DataFrame and writes its output to a results directory."""
