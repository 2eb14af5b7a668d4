"""Text corpus preprocessing for LLM training. See README.md in this directory for the operators."""
