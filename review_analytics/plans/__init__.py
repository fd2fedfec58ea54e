"""Questions and pipelines built from the operators."""
